"""Exact centroid clustering over a vector-approximation file.

Beside each vector lie the cells of its components: one of a few intervals of equal
frequency each, held in a byte. A round adds up looked-up bounds by cell, which gives each
centroid's distance an interval. Where one interval lies below all others the vector's
centroid is known; only the other vectors are handed on in full for exact distances.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.storage import stored

#: Bits of a cell; eight at most, as a cell is stored as a byte.
CELL_BITS = 6


def integer_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """vec_id, values floor(scale * x): vectors of ``dims`` components, none null or non-finite."""
    x = F.col(vector_col).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kept = vectors.where((F.size(x) == dims) & ~odd)
    return kept.select(F.col(id_col).alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("values"))


def cell_bounds(rows: DataFrame, dims: int, bits: int = CELL_BITS):
    """Lowest and highest value of each cell: two arrays of (component, cell)."""
    import numpy as np

    parts = 1 << bits
    shares = [k / parts for k in range(1, parts)]
    found = rows.agg(
        *[
            F.struct(F.min(x), F.percentile_approx(x, shares), F.max(x))
            for x in (F.get("values", F.lit(i)) for i in range(dims))
        ]
    ).first()
    low = np.array([[first, *(c + 1 for c in cuts)] for first, cuts, _ in found])
    high = np.array([[*cuts, last] for _, cuts, last in found])
    return low, high


def with_cells(rows: DataFrame, high) -> DataFrame:
    """Adds ``cells``, a byte for each component."""

    @F.arrow_udf("binary")
    def cells(values: pa.Array) -> pa.Array:
        import numpy as np

        x = values.flatten().to_numpy().reshape(len(values), -1)
        found = np.stack([np.searchsorted(h[:-1], x[:, i]) for i, h in enumerate(high)], axis=1)
        return pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary())

    return rows.withColumn("cells", cells("values"))


def distance_bounds(low, high, centroids):
    """For each component, cell and centroid the least and greatest share of the distance.

    The vector's own square length, which all its distances contain, is left out: without
    it |x - c|^2 is the sum of c^2 - 2xc, whose intervals are far narrower.
    """
    import numpy as np

    c = np.asarray(centroids).T[:, None, :]
    ends = c * c - 2 * low[:, :, None] * c, c * c - 2 * high[:, :, None] * c
    return np.minimum(*ends), np.maximum(*ends)


def nearest(values: Column, cells: Column, centroids: list[list[int]], low, high) -> Column:
    """The number of the centroid next to each vector; of equally near ones the smallest."""
    least, greatest = distance_bounds(low, high, centroids)

    @F.arrow_udf("int")
    def by_cells(cells: pa.Array) -> pa.Array:
        import numpy as np

        at = np.frombuffer(b"".join(cells.to_pylist()), np.uint8).reshape(len(cells), len(least))
        from_, to = (np.zeros((len(at), least.shape[2]), np.int64) for _ in range(2))
        for i in range(len(least)):
            from_ += least[i][at[:, i]]
            to += greatest[i][at[:, i]]
        overlap = (from_ <= to.min(axis=1)[:, None]).sum(axis=1) > 1
        return pa.array(to.argmin(axis=1), pa.int32(), mask=overlap)

    @F.arrow_udf("int")
    def in_full(values: pa.Array) -> pa.Array:
        import numpy as np

        c = np.asarray(centroids)
        asked = values.is_valid().to_numpy(zero_copy_only=False)
        x = values.drop_null().flatten().to_numpy().reshape(-1, c.shape[1])
        found = np.zeros(len(values), np.int32)
        found[asked] = ((c * c).sum(axis=1) - 2 * (x @ c.T)).argmin(axis=1)
        return pa.array(found, mask=~asked)

    known = by_cells(cells)
    return F.coalesce(known, in_full(F.when(known.isNull(), values)))


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    dims: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256: k-means clusters.

    Components become floor(scale * x) and all sums are exact. The ``k`` vectors with the
    smallest SHA-256 of ``seed:vec_id`` are the first centroids. Each round assigns every
    vector to the nearest centroid and moves each centroid to the floor of its vectors'
    mean; one without vectors stays. Distances are squared and must fit 64 bits.

    Vectors that are null, of another length, or have null or non-finite components take
    no part. Rows that share an id, or have none, count each. Fewer than ``k`` vectors give
    as many centroids; without any the result is empty.
    """
    rows = stored(integer_vectors(vectors, dims, scale, id_col, vector_col), "integer-vectors")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(mark, "values").limit(k).select("values").collect()
    centroids = [list(r["values"]) for r in first]
    if centroids:
        low, high = cell_bounds(rows, dims)
        rows = stored(with_cells(rows, high), "vector-cells")
        sums = [F.sum(F.get("values", F.lit(i))) for i in range(dims)]
        for _ in range(rounds):
            cluster = nearest(F.col("values"), F.col("cells"), centroids, low, high)
            moved = rows.select("values", cluster.alias("cluster")).groupBy("cluster")
            for number, count, *total in moved.agg(F.count("*"), *sums).collect():
                centroids[number] = [s // count for s in total]
        cluster = nearest(F.col("values"), F.col("cells"), centroids, low, high)
    else:
        cluster = F.lit(None).cast("int")
    named = [(i, c, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    final = rows.sparkSession.createDataFrame(named, "cluster int, centroid array<bigint>, centroid_sha256 string")
    apart = F.zip_with("values", "centroid", lambda x, c: (x - c) * (x - c))
    distance = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d)
    assigned = rows.select("vec_id", "values", cluster.alias("cluster")).join(F.broadcast(final), "cluster")
    assigned = stored(assigned.select("vec_id", "cluster", distance.alias("distance"), "centroid_sha256"), "clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.sum("distance")).first()[0]
    # one row for each centroid
    return assigned.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("bigint").alias("inertia"), "centroid_sha256"
    )
