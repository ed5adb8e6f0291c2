"""Exact search for the largest inner products, in buckets of similar vector length.

A query's k-th best score so far, divided by its length and a bucket's greatest length,
is the cosine that a vector of the bucket must reach. Above 1 the whole bucket is passed
over. A high cosine narrows one coordinate of the direction, a low one only the length;
the vectors that are left have their products taken in full.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.llm.storage import stored
from plantcast.session import workspace_dir

BUCKET_ROWS = 4096
#: Queries that are compared with all vectors in one pass over them.
QUERY_BLOCK = 16_384
#: Longest vectors that give each query its first threshold.
SEED_ROWS = 1024
#: From this local cosine on, a coordinate prunes more than the length does.
COORDINATE_COSINE = 0.8


def _matrix(values: pa.Array, width: int):
    """Vectors as rows of 64-bit integers; shorter ones end in zeros."""
    import numpy as np

    lists = [np.asarray(v, np.int64) for v in values.to_pylist()]
    out = np.zeros((len(lists), width), np.int64)
    for i, v in enumerate(lists):
        out[i, : len(v)] = v
    return out


def _products(a, b):
    """Exact integer products; floating point where no sum can pass 2^53."""
    import numpy as np

    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class _Best:
    """The k best (score, then smaller id) candidates of each query, and its threshold."""

    def __init__(self, ids, queries, k: int):
        import numpy as np

        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.maximum(np.linalg.norm(queries.astype(np.float64), axis=1), 1e-12)
        self.floor = np.full(len(ids), -np.inf)
        self.found = [np.zeros(0, np.int64)] * 3  # query's place, vector id, score

    def add(self, places, vec_ids, scores) -> None:
        import numpy as np

        rows = [np.concatenate(x) for x in zip(self.found, (places, vec_ids, scores), strict=True)]
        order = np.lexsort((rows[1], -rows[2], rows[0]))
        rows = [x[order] for x in rows]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(len(order)) - first
        full = rank == self.k - 1
        self.floor[rows[0][full]] = np.maximum(self.floor[rows[0][full]], rows[2][full])
        self.found = [x[rank < self.k] for x in rows]

    def search(self, vec_ids, vectors) -> None:
        """Adds what one bucket, in any order, holds above the thresholds."""
        import numpy as np

        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        # a task may read several files in turn, so lengths can rise within a bucket
        order = np.argsort(-norms, kind="stable")
        vec_ids, vectors, norms = vec_ids[order], vectors[order], norms[order]
        needed = self.floor / self.norms * (1 - 1e-9 * np.sign(self.floor))  # least length
        top = max(float(norms[0]), 1e-12)
        cosine = needed / top
        hits = []
        by_coordinate = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1))
        if len(by_coordinate):
            directions = vectors / np.maximum(norms, 1e-12)[:, None]
        for q in by_coordinate:
            unit = self.queries[q] / self.norms[q]
            focus = int(np.abs(unit).argmax())
            angle, spread = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(cosine[q])
            low = np.cos(min(angle + spread, np.pi)) - 1e-9
            high = np.cos(max(angle - spread, 0.0)) + 1e-9
            near = np.flatnonzero((directions[:, focus] >= low) & (directions[:, focus] <= high))
            hits.append((np.array([q]), near))
        by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
        for at in range(0, len(by_length), 512):
            group = by_length[at : at + 512]
            longest = np.searchsorted(-norms, -max(needed[group].min(), 0.0), side="right")
            hits.append((group, np.arange(longest if needed[group].min() > 0 else len(norms))))
        for group, near in hits:
            scores = _products(self.queries[group], vectors[near])
            above = (scores >= self.floor[group][:, None]) & (vec_ids[near] != self.ids[group][:, None])
            q, v = np.nonzero(above)
            if len(q):
                self.add(group[q], vec_ids[near][v], scores[q, v])


def _integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """vec_id, values floor(scale * x) and norm of the rows whose components are finite."""
    x = F.col(vector_col).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & ~F.coalesce(odd, F.lit(False)))
    values = F.transform(x, lambda v: F.floor(v * scale))
    rows = usable.select(F.col(id_col).cast("bigint").alias("vec_id"), values.alias("values"))
    square = F.aggregate("values", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    return rows.withColumn("norm", F.sqrt(square))


def top_products(
    vectors: DataFrame,
    is_query,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """query_id, rank, vec_id, score: the k largest products of every query.

    ``is_query`` is a condition on ``vec_id``. Components become floor(scale * x), and
    scores, which must fit 64 bits, are exact; ties go to the smaller id. Null vectors and
    those with null or non-finite components take no part, nor do rows without an id. A
    shorter vector counts as ending in zeros. Rows that share an id are candidates each,
    but never for a query of that id, which is asked once.
    """
    spark = vectors.sparkSession
    rows = _integer_vectors(vectors, id_col, vector_col, scale)
    # the id splits runs of equal length, such as copies of one vector, over partitions
    by_length = rows.repartitionByRange(F.desc("norm"), "vec_id")
    rows = stored(by_length.sortWithinPartitions(F.desc("norm"), "vec_id"), "vectors")
    queries = rows.where(is_query).groupBy("vec_id").agg(F.max("values").alias("values"))
    in_order = queries.orderBy("vec_id")
    queries = stored(in_order, "queries")
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0
    seeds = rows.orderBy(F.desc("norm"), "vec_id").limit(SEED_ROWS).select("vec_id", "values").toArrow()
    seed_ids = seeds.column("vec_id").to_numpy()
    seed_values = _matrix(seeds.column("values"), width)
    folder = workspace_dir(spark, "top-products")
    schema = "query_id bigint, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(folder)

    after = None
    while True:  # one bounded block of queries after another, each against all vectors
        rest = queries if after is None else queries.where(F.col("vec_id") > after)
        block = rest.orderBy("vec_id").limit(QUERY_BLOCK).toArrow()
        if not block.num_rows:
            break
        ids = block.column("vec_id").to_numpy()
        after = int(ids[-1])
        asked = _matrix(block.column("values"), width)
        seeded = _Best(ids, asked, k)
        seeded.search(seed_ids, seed_values)
        shared = spark.sparkContext.broadcast((ids, asked, seeded.floor))

        def search(batches, shared=shared):
            ids, asked, floor = shared.value
            best = _Best(ids, asked, k)
            best.floor = floor.copy()
            for batch in batches:
                vec_ids = batch.column(0).to_numpy()
                for at in range(0, batch.num_rows, BUCKET_ROWS):
                    part = batch.slice(at, BUCKET_ROWS)
                    best.search(vec_ids[at : at + BUCKET_ROWS], _matrix(part.column(1), width))
            places, found, scores = best.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[places]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"]
            )

        rows.select("vec_id", "values").mapInArrow(search, schema).write.mode("append").parquet(folder)
        if block.num_rows < QUERY_BLOCK:
            break
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema(schema).parquet(folder)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
