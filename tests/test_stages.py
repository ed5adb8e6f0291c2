"""The fitted steps as ML stages: fit, transform, pipeline and save/load."""

from __future__ import annotations

import math
import tempfile

from pyspark.ml import Pipeline, PipelineModel

from plantcast.operators.stages import StandardScaleEstimator, YeoJohnsonEstimator


def test_pipeline_fits_transforms_and_reloads(spark):
    rows = [(float(i), float(i * i % 7), 1.0) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    pipeline = Pipeline(
        stages=[
            YeoJohnsonEstimator(inputCols=["a", "b", "c"]),
            StandardScaleEstimator(inputCols=["a", "b"]),
        ]
    )
    model = pipeline.fit(df)
    out = model.transform(df).toPandas()
    assert abs(out["a"].mean()) < 1e-9 and math.isclose(out["a"].std(ddof=0), 1.0, rel_tol=1e-9)
    assert (out["c"] == 0.0).all()
    assert model.stages[0].getOrDefault("lambdas")[2] == 1.0
    path = tempfile.mkdtemp(prefix="stages-") + "/pipeline"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(df).toPandas()
    assert (again.to_numpy() == out.to_numpy()).all()
