"""Boosted trees: fit, score, persist, export, and the recursive forecast.

Training uses MLlib's ``GBTRegressor`` on z-scored features. The recursion cannot call
a JVM model from a Python worker and 60 chained ``transform`` calls would make 60 jobs
and a growing plan, so the fitted ensemble is exported once (its nodes, bounded by
``2^(depth+1) - 1`` per tree) and broadcast; ``mapInPandas`` then runs all steps for a
batch of series with numpy. The export is checked against ``transform`` in tests.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast.operators.scaling import StandardScaling, fit_standard_scaling
from plantcast.session import ensure_checkpoint_dir, ship_by_value

GBT_ROUNDS = 300
GBT_DEPTH = 4
GBT_RATE = 0.05
GBT_SEED = 42
# Feature that only the anchor rows of the training table set; see ``with_anchor_rows``.
ANCHOR = "_anchor"
# Training rows a partition holds at least, as long as the cluster has cores for more.
ROWS_PER_PARTITION = 20_000
# Training rows a partition holds at most, so that it fits into a task's memory.
MOST_ROWS_PER_PARTITION = 1_000_000
# MLlib trees have no leaf-value L2 penalty (the nightly model used strength 5); a
# floor of as many rows per leaf is the nearest MLlib control.
GBT_MIN_LEAF_ROWS = 5


@dataclass
class TreeEnsemble:
    """Flat arrays of a regression tree ensemble, evaluated with numpy.

    For tree ``t`` and node ``i``: ``feature[t, i]`` (-1 for a leaf), ``threshold``,
    ``left`` and ``right`` child positions, and the node's ``value``. A row goes left
    when its feature value is <= the threshold, as in MLlib's continuous splits.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=float)
        rows = np.arange(x.shape[0])
        total = np.zeros(x.shape[0])
        for t in range(self.feature.shape[0]):
            node = np.zeros(x.shape[0], dtype=np.int64)
            for _ in range(self.depth + 1):
                f = self.feature[t, node]
                leaf = f < 0
                if leaf.all():
                    break
                fx = x[rows, np.where(leaf, 0, f)]
                go_left = fx <= self.threshold[t, node]
                nxt = np.where(go_left, self.left[t, node], self.right[t, node])
                node = np.where(leaf, node, nxt)
            total += self.weights[t] * self.value[t, node]
        return total


def export_trees(spark: SparkSession, model: GBTRegressionModel, model_path: str) -> TreeEnsemble:
    """Read the saved ensemble's node table into flat arrays.

    The node table has at most ``trees x (2^(depth+1) - 1)`` rows, a bound fixed by
    the model's parameters, so collecting it is safe.
    """
    depth = int(model.getOrDefault("maxDepth"))
    n_trees = len(model.treeWeights)
    max_nodes = 2 ** (depth + 1) - 1
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select(
            "treeID",
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.prediction").alias("prediction"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.when(F.col("nodeData.split.numCategories") < 0, F.col("nodeData.split.featureIndex"))
            .otherwise(0)
            .alias("feature"),
            F.when(F.col("nodeData.split.numCategories") < 0, F.get("nodeData.split.leftCategoriesOrThreshold", 0))
            # splits by anchor group: whatever their features, all real rows go the same way
            .when(F.array_contains("nodeData.split.leftCategoriesOrThreshold", 0.0), float("inf"))
            .otherwise(float("-inf"))
            .alias("threshold"),
        )
        .limit(n_trees * max_nodes + 1)
        .toPandas()
    )
    if len(nodes) > n_trees * max_nodes:
        raise ValueError("tree node table is larger than the model's depth allows")
    width = int(nodes["id"].max()) + 1 if len(nodes) else 1
    feature = np.full((n_trees, width), -1, dtype=np.int64)
    threshold = np.zeros((n_trees, width))
    left = np.zeros((n_trees, width), dtype=np.int64)
    right = np.zeros((n_trees, width), dtype=np.int64)
    value = np.zeros((n_trees, width))
    t = nodes["treeID"].to_numpy()
    i = nodes["id"].to_numpy()
    is_leaf = nodes["left"].to_numpy() < 0
    feature[t, i] = np.where(is_leaf, -1, nodes["feature"].to_numpy())
    threshold[t, i] = nodes["threshold"].to_numpy(dtype=float)
    left[t, i] = np.where(is_leaf, 0, nodes["left"].to_numpy())
    right[t, i] = np.where(is_leaf, 0, nodes["right"].to_numpy())
    value[t, i] = nodes["prediction"].to_numpy()
    return TreeEnsemble(
        feature, threshold, left, right, value, np.asarray(model.treeWeights, dtype=float), depth
    )


@dataclass
class FittedForecaster:
    """The scaler, the trees and the ordered feature names they expect."""

    feature_names: list[str]
    scaling: StandardScaling
    model: GBTRegressionModel
    target: str = "oee"
    extra: dict = field(default_factory=dict)

    def score(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Adds the model's prediction to rows holding the unscaled feature columns."""
        keep = df.columns
        scaled = {f"_z{i}": e for i, e in enumerate(self.scaling.expressions().values())}
        scaled[ANCHOR] = F.lit(0.0)
        vec = VectorAssembler(
            inputCols=list(scaled), outputCol="_features", handleInvalid="error"
        ).transform(df.withColumns(scaled))
        out = self.model.setFeaturesCol("_features").setPredictionCol("_prediction").transform(vec)
        return out.select(*[F.col(c) for c in keep], F.col("_prediction").alias(prediction))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/trees")
        spec = {
            "feature_names": self.feature_names,
            "scaling": self.scaling.to_json(),
            "target": self.target,
            "extra": self.extra,
        }
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        spark.createDataFrame([(json.dumps(spec),)], "spec string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/spec")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FittedForecaster:
        spec = json.loads(spark.read.text(f"{path}/spec").first()[0])
        model = GBTRegressionModel.load(f"{path}/trees")
        return FittedForecaster(
            list(spec["feature_names"]),
            StandardScaling.from_json(spec["scaling"]),
            model,
            spec.get("target", "oee"),
            spec.get("extra", {}),
        )

    def ensemble(self, spark: SparkSession, path: str) -> TreeEnsemble:
        return export_trees(spark, self.model, f"{path}/trees")


def with_anchor_rows(rows: DataFrame, depth: int, min_leaf_rows: int) -> DataFrame:
    """``rows`` (features, ``_label``) and a few more that make boosting start from the mean.

    MLlib gives the first tree full weight, so on small tables it fits noise that the
    later, weighted trees cannot take back. The added rows have labels so far out that each
    level of the first tree splits off one group of them. All real rows end in one leaf,
    which holds their mean. The first tree fits the added rows exactly, so they leave the
    later trees nothing to learn but zero.
    """
    features = [c for c in rows.columns if c != "_label"]
    size = rows.agg(F.sqrt(F.sum(F.col("_label") ** 2))).first()[0] or 0.0
    anchors = [(float(k), (1.0 + size) * 10.0 ** (k + 1)) for k in range(1, depth + 1) for _ in range(min_leaf_rows)]
    added = rows.sparkSession.createDataFrame(anchors, f"{ANCHOR} double, _label double").coalesce(1)
    both = rows.withColumn(ANCHOR, F.lit(0.0)).unionByName(
        added.select(*[F.lit(0.0).alias(c) for c in features], ANCHOR, "_label")
    )
    groups = {"ml_attr": {"type": "nominal", "vals": [str(k) for k in range(depth + 1)]}}
    return both.select(*features, F.col(ANCHOR).alias(ANCHOR, metadata=groups), "_label")


def training_partitions(rows: int, cores: int) -> int:
    """Partitions for boosting on so many rows.

    Each tree level is a job that shuffles from all partitions to as many, so more of them
    than cores only add small tasks, 1,200 times over for 300 trees.
    """
    return max(min(1 + rows // ROWS_PER_PARTITION, cores), -(-rows // MOST_ROWS_PER_PARTITION))


def fit_forecaster(
    train: DataFrame,
    feature_names: Sequence[str],
    target: str = "oee",
    rounds: int = GBT_ROUNDS,
    depth: int = GBT_DEPTH,
    rate: float = GBT_RATE,
    seed: int = GBT_SEED,
    min_leaf_rows: int = GBT_MIN_LEAF_ROWS,
) -> FittedForecaster:
    """Z-score the training rows with their own statistics and fit boosted trees.

    ``min_leaf_rows`` is MLlib's ``minInstancesPerNode``, the leaf-size floor that
    stands in for leaf-value regularisation, which MLlib's trees do not have.
    """
    names = list(feature_names)
    scaling = fit_standard_scaling(train, names)
    scaled = scaling.transform(train).select(*names, F.col(target).alias("_label"))
    anchored = with_anchor_rows(scaled, depth, min_leaf_rows)
    assembled = VectorAssembler(inputCols=[*names, ANCHOR], outputCol="_features").transform(anchored)
    gbt = GBTRegressor(
        featuresCol="_features",
        labelCol="_label",
        maxIter=rounds,
        maxDepth=depth,
        stepSize=rate,
        seed=seed,
        subsamplingRate=1.0,
        minInstancesPerNode=min_leaf_rows,
    )
    rows = assembled.select("_features", "_label")
    parts = training_partitions(train.count(), train.sparkSession.sparkContext.defaultParallelism)
    # dealt out evenly, and stored so that the tasks of every tree carry no plan of the features
    dealt = rows.coalesce(1) if parts == 1 else rows.repartition(parts)
    ensure_checkpoint_dir(train.sparkSession)
    return FittedForecaster(names, scaling, gbt.fit(dealt.checkpoint()), target)


def shift_left_append(x: np.ndarray, prediction: np.ndarray) -> np.ndarray:
    """The nightly job's update step: drop the first feature, append the prediction.

    This shifts every feature one place to the left, so from the second step on the
    values sit under other features' names. The step is kept because published
    forecasts depend on it; pass another ``update`` to change it.
    """
    return np.concatenate([x[:, 1:], prediction.reshape(-1, 1)], axis=1)


def recursive_forecast(
    seeds: DataFrame,
    keys: Sequence[str],
    feature_names: Sequence[str],
    predictor: Callable[[np.ndarray], np.ndarray],
    horizon: int = 60,
    update: Callable[[np.ndarray, np.ndarray], np.ndarray] = shift_left_append,
    day_col: str = "day",
) -> DataFrame:
    """Run the recursion for every seed row at once.

    ``seeds`` holds one row per series: the keys, the last day and the unscaled
    feature columns. ``predictor`` maps an (n, width) matrix to n predictions and is
    shipped to the workers with the closure (broadcast by Spark with the task).
    Output: keys, step (1-based), forecast_date = last day + step, oee.
    """
    ship_by_value()
    keys = list(keys)
    names = list(feature_names)
    seed_cols = seeds.select(
        *keys,
        F.col(day_col).alias("_last_day"),
        F.array(*[F.col(c).cast("double") for c in names]).alias("_x"),
    )
    key_fields = [f for f in seeds.schema.fields if f.name in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("step", T.IntegerType()),
            T.StructField("forecast_date", T.DateType()),
            T.StructField("oee", T.DoubleType()),
        ]
    )

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack([np.asarray(v, dtype=float) for v in pdf["_x"]])
            preds = []
            for _ in range(horizon):
                p = np.asarray(predictor(x), dtype=float).reshape(-1)
                preds.append(p)
                x = update(x, p)
            steps = np.arange(1, horizon + 1)
            n = len(pdf)
            out = {k: np.repeat(pdf[k].to_numpy(), horizon) for k in keys}
            out["step"] = np.tile(steps, n).astype("int32")
            last = pd.to_datetime(pdf["_last_day"]).to_numpy()
            out["forecast_date"] = (
                np.repeat(last, horizon) + np.tile(steps, n) * np.timedelta64(1, "D")
            )
            out["oee"] = np.column_stack(preds).reshape(-1)
            frame = pd.DataFrame(out)
            frame["forecast_date"] = pd.to_datetime(frame["forecast_date"]).dt.date
            yield frame

    return seed_cols.mapInPandas(run, out_schema)


def linear_predictor(weights: Sequence[float], intercept: float = 0.0):
    """A fixed linear predictor ``intercept + x @ weights`` for checking the recursion."""
    w = np.asarray(weights, dtype=float)

    def predict(x: np.ndarray) -> np.ndarray:
        return intercept + x[:, : len(w)] @ w

    return predict


def tree_predictor(ensemble: TreeEnsemble, scaling: StandardScaling):
    """Scale the raw feature row with the training statistics, then score the trees."""
    means = np.asarray(scaling.means, dtype=float)
    scales = np.asarray(scaling.scale_values(), dtype=float)

    def predict(x: np.ndarray) -> np.ndarray:
        return ensemble.predict((x - means) / scales)

    return predict
