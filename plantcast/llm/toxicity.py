"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a document's grade exceeds k is the logistic function of its score less
the k-th threshold. One set of word weights serves all thresholds, which stay in order.
The gaps between them grow with the text, as a long one needs more words of a kind for the
same grade. The expected grade is the severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.storage import stored

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCS = 20_000
GRADES = 4
#: Features of the text whose gaps between thresholds the model states.
USUAL_FEATURES = 100
MIN_DOCS, SIGNIFICANCE = 3, 5.0
PASSES, PENALTY = 300, 1e-4


def text_features(text: str | None) -> set[str]:
    """A text's distinct lower-case words without marks at their ends, and their stems.

    The stem of a longer word is its first five letters with a star.
    """
    words = {w.strip(".,;:!?\"'()[]*#$%&|<>-") for w in (text or "").lower().split()}
    return words | {w[:5] + "*" for w in words if len(w) > 5}


def thresholds(first: float, gaps, growth: float, features):
    """Ordered thresholds for texts with these numbers of features, a row for each text.

    ``gaps`` are logarithms, so thresholds cannot cross.
    """
    import numpy as np

    size = np.log(np.maximum(features, 1) / USUAL_FEATURES)
    widths = np.exp(np.asarray(gaps) + growth * size[:, None])
    return first + np.cumsum(np.hstack([np.zeros((len(size), 1)), widths]), axis=1)


@dataclass
class SeverityModel:
    """Word weights, the first threshold, the gaps to the next ones and their growth."""

    weights: dict[str, float]
    first: float
    gaps: list[float]
    growth: float = 0.0

    def severity(self, text: Column) -> Column:
        """The expected grade of a text, from 0 (clean) to the highest grade."""
        model = self

        @F.arrow_udf("double")
        def expected(texts: pa.Array) -> pa.Array:
            import numpy as np

            scores, sizes = np.zeros((len(texts), 1)), np.zeros(len(texts))
            for i, text in enumerate(texts):
                features = text_features(text.as_py())
                sizes[i] = len(features)
                scores[i] = sum(model.weights[w] for w in sorted(features & model.weights.keys()))
            cuts = thresholds(model.first, model.gaps, model.growth, sizes)
            above = 1 / (1 + np.exp(np.clip(cuts - scores, -500, 500)))
            return pa.array(above.sum(axis=1), pa.float64())

        return expected(text)


def fit_ordinal(rows, columns, features, grades, n_words: int, n_grades: int):
    """Weights, first threshold, gaps and growth that maximise the penalised ordinal likelihood.

    ``rows`` and ``columns`` list the words present in each document, ``features`` the
    size of each. Adam steps on the full gradient.
    """
    import numpy as np

    grades, features = np.asarray(grades), np.asarray(features)
    n, at = len(grades), np.arange(len(grades))
    size = np.log(np.maximum(features, 1) / USUAL_FEATURES)
    share = np.clip([(grades > k).mean() for k in range(n_grades - 1)], 1e-4, 1 - 1e-4)
    cuts = np.log((1 - share) / share)
    params = np.concatenate([np.zeros(n_words), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.01)), [0.0]])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, PASSES + 1):
        weights, first, gaps, growth = params[:n_words], params[n_words], params[n_words + 1 : -1], params[-1]
        cuts = thresholds(first, gaps, growth, features)
        score = np.bincount(rows, weights[columns], minlength=n)
        above = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
        edges = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        slope = edges * (1 - edges)
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-12)
        d_score = (slope[at, grades] - slope[at, grades + 1]) / chance / n
        d_cuts = np.zeros((n, n_grades + 1))
        d_cuts[at, grades] -= slope[at, grades] / chance / n
        d_cuts[at, grades + 1] += slope[at, grades + 1] / chance / n
        # a gap moves every threshold after it
        d_gaps = np.cumsum(d_cuts[:, -2:0:-1], axis=1)[:, ::-1][:, 1:] * np.diff(cuts, axis=1)
        d_weights = np.bincount(columns, d_score[rows], minlength=n_words) - PENALTY * weights
        d_growth = (d_gaps.sum(axis=1) * size).sum()
        gradient = np.concatenate([d_weights, [-d_score.sum()], d_gaps.sum(axis=0), [d_growth]])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        params += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return params[:n_words], params[n_words:]


def typical_words(marked: DataFrame, max_words: int | None = None) -> DataFrame:
    """Features that toxic documents hold far more often than chance would have it.

    ``marked`` has columns toxic and features. A feature is kept when its share of toxic
    documents lies ``SIGNIFICANCE`` standard deviations above the overall share, so words
    of single documents teach nothing. ``max_words`` keeps only the most typical ones.
    """
    toxic = F.count_if("toxic")
    share = marked.agg(toxic / F.greatest(F.count("*"), F.lit(1))).first()[0]
    counts = marked.select("toxic", F.explode("features").alias("word")).groupBy("word")
    counts = counts.agg(F.count("*").alias("found"), toxic.alias("in_toxic"))
    above = F.col("in_toxic") - F.col("found") * share
    score = above / F.sqrt(F.greatest(F.col("found") * (share * (1 - share)), F.lit(1e-12)))
    typical = counts.where((F.col("found") >= MIN_DOCS) & (score >= SIGNIFICANCE))
    return (typical if max_words is None else typical.orderBy(score.desc(), "word").limit(max_words)).select("word")


def severity_grades(typical, features, toxic, n_grades: int):
    """Grades for documents that are only labelled toxic or not.

    Clean documents get 0. A toxic one gets a grade from 1 up by the share of its features
    that are typical of toxic documents, cut at the quantiles of that share. So a long
    document isn't graded higher for its length.
    """
    import numpy as np

    toxic = np.asarray(toxic, bool)
    share = np.asarray(typical) / np.maximum(features, 1)
    held = share[toxic & (share > 0)]
    cuts = np.quantile(held, np.arange(1, n_grades - 1) / (n_grades - 1)) if len(held) else []
    return np.where(toxic, 1 + np.searchsorted(cuts, share), 0)


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = TRAINING_DOCS,
    max_words: int | None = None,
    n_grades: int = GRADES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SeverityModel:
    """Fits the model on a hashed sample of at most ``max_docs`` labelled documents.

    The model knows every word that is typical of toxic documents, or with ``max_words``
    the most typical ones. Rows without a label, and labels without a document, take no
    part. Without any toxic training document every text gets severity 0.
    """
    given = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    sample = (
        given.select(F.col(id_col).alias("label_id"), (F.col(label_col) > 0).alias("toxic"))
        .orderBy(F.xxhash64("label_id"), "label_id", "toxic")
        .limit(max_docs)
    )
    sample = stored(sample, "toxicity-sample")

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_features(t.as_py())) for t in texts], pa.list_(pa.string()))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = texts.join(sample, F.col("doc_id") == F.col("label_id")).select(
        F.monotonically_increasing_id().alias("row"), "toxic", features("text").alias("features")
    )
    marked = stored(marked, "toxicity-features")
    known = marked.select("row", F.explode("features").alias("word")).join(typical_words(marked, max_words), "word")
    known = known.groupBy("row").agg(F.sort_array(F.collect_list("word")).alias("typical"))
    training = marked.join(known, "row", "left").select(
        "row", "toxic", F.size("features").alias("n"), F.coalesce("typical", F.array()).alias("typical")
    )

    def fit(batches):
        import numpy as np

        table = pa.Table.from_batches(batches).combine_chunks()
        toxic, typical = table["toxic"].to_pylist(), table["typical"].to_pylist()
        index: dict[str, int] = {}
        columns = np.array([index.setdefault(w, len(index)) for words in typical for w in words], np.int64)
        held, features = [len(t) for t in typical], table["n"].to_numpy()
        rows = np.repeat(np.arange(len(held)), held)
        grades = severity_grades(held, features, toxic, n_grades)
        weights, steps = fit_ordinal(rows, columns, features, grades, len(index), n_grades)
        # the thresholds' numbers come first, in order, without a word
        words, values = [None] * len(steps) + list(index), [*steps, *weights]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(values, pa.float64())], ["word", "value"])

    if marked.where("toxic").isEmpty():
        return SeverityModel({}, 50.0, [0.0] * (n_grades - 2))
    # one task holds the typical words of the bounded sample
    one = training.repartition(1).sortWithinPartitions("row").drop("row")
    model = one.mapInArrow(fit, "word string, value double").collect()
    first, *gaps, growth = (r["value"] for r in model if r["word"] is None)
    return SeverityModel({r["word"]: r["value"] for r in model if r["word"] is not None}, first, gaps, growth)


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, severity (expected grade), grade (rounded) and toxic (severity over 0.5).

    One row per input row; whole texts are read. Null and empty texts have no words and
    get the severity of the thresholds alone.
    """
    graded = docs.select(F.col(id_col).alias("doc_id"), model.severity(F.col(text_col)).alias("severity"))
    return graded.select(
        "doc_id", "severity", F.round("severity").cast("int").alias("grade"), (F.col("severity") > 0.5).alias("toxic")
    )
