"""A compressed store of token ids in ascending document order.

The folder holds ``codebook`` (symbol, length) and ``blocks``: one row per document with
its id, number of ids, Huffman codes and checkpoints, sorted by document id. The code is
built from the counts of all ids in the store.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantcast.llm import huffman
from plantcast.llm.storage import stored
from plantcast.llm.tokens import worker_encoder

ENCODED_AT_ONCE = 500_000
DECODED_AT_ONCE = 4_000_000


def _slices(sizes: list[int], limit: int):
    """Ranges of consecutive blocks holding about ``limit`` ids, one block at least."""
    first = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def _id_counts(ids: DataFrame) -> list:
    """Occurrences of each id over all documents; at most one row per vocabulary entry."""

    def count(batches):
        import numpy as np
        import pyarrow as pa

        total = np.zeros(1, np.int64)
        for batch in batches:
            blocks = [np.frombuffer(v.as_buffer(), "<u4") for v in batch.column(0)]
            for a, b in _slices([len(x) for x in blocks], ENCODED_AT_ONCE):
                found = np.bincount(np.concatenate(blocks[a:b]))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = ids.select("ids").mapInArrow(count, "id bigint, n bigint")
    return counted.groupBy("id").agg(F.sum("n").alias("n")).collect()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encodes every text, appends ``end_id`` and writes the store to a new folder.

    Null and empty texts hold the end id alone. Rows that share a document id stay
    separate blocks, ordered by their number of ids. An empty table gives an empty store.
    """
    spark = docs.sparkSession

    def encode(batches):
        import pyarrow as pa

        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            ids = encoder.encode(batch.column(1), end_id)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    ids = stored(texts.mapInArrow(encode, "doc_id bigint, ids binary"), "token-ids")

    counts = _id_counts(ids)
    n_symbols = max((r["id"] for r in counts), default=0) + 1
    by_id = [0] * n_symbols
    for r in counts:
        by_id[r["id"]] = r["n"]
    lengths = huffman.code_lengths(by_id)
    codebook = [(i, int(n)) for i, n in enumerate(lengths) if n]
    spark.createDataFrame(codebook, "symbol bigint, length int").coalesce(1).write.parquet(
        f"{folder}/codebook"
    )

    # bounds of equal shares of the documents, so that parts ascend with document ids
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = ids.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts)

    def compress(batches):
        import numpy as np
        import pyarrow as pa

        codes = huffman.canonical_codes(lengths)
        for batch in batches:
            place = np.searchsorted(bounds, batch.column(0).fill_null(-(1 << 63)).to_numpy())
            blocks = [np.frombuffer(v.as_buffer(), "<u4") for v in batch.column(1)]
            sizes = [len(b) for b in blocks]
            for a, b in _slices(sizes, ENCODED_AT_ONCE):
                payloads, marks = huffman.encode_blocks(blocks[a:b], lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(place[a:b], pa.int32()),
                        batch.column(0)[a:b],
                        pa.array(sizes[a:b], pa.int64()),
                        pa.array(payloads, pa.binary()),
                        pa.array([m.astype("<u8").tobytes() for m in marks], pa.binary()),
                    ],
                    ["part", "doc_id", "n_ids", "codes", "checkpoints"],
                )

    blocks = ids.mapInArrow(
        compress, "part int, doc_id bigint, n_ids bigint, codes binary, checkpoints binary"
    )
    (
        blocks.repartitionById(parts, "part")
        .drop("part")
        .sortWithinPartitions("doc_id", "n_ids", "codes")
        .withColumn("position", F.monotonically_increasing_id())
        .write.option("compression", "none")
        .parquet(f"{folder}/blocks")
    )


def token_starts(spark: SparkSession, folder: str) -> DataFrame:
    """position, start: how many ids of the store precede each document."""
    blocks = spark.read.parquet(f"{folder}/blocks").select(
        "position", "n_ids", F.shiftright("position", 33).alias("part")
    )
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("position")
    running = F.sum("n_ids").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return (
        blocks.withColumn("running", running)
        .join(parts, "part")
        .select("position", (F.col("base") + F.col("running") - F.col("n_ids")).alias("start"))
    )


def read_token_store(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """position, doc_id, n_tokens, ids_crc32 and, with ``keep_ids``, the decoded ids.

    The ids are little-endian unsigned 32-bit bytes; positions ascend with document ids.
    """
    codebook = spark.read.parquet(f"{folder}/codebook").collect()  # one row per symbol
    lengths = [0] * (max((r["symbol"] for r in codebook), default=0) + 1)
    for r in codebook:
        lengths[r["symbol"]] = r["length"]

    def decode(batches):
        import numpy as np
        import pyarrow as pa

        table = huffman.decoding_table(np.asarray(lengths, np.uint8))
        for batch in batches:
            sizes = batch.column("n_ids").to_pylist()
            for a, b in _slices(sizes, DECODED_AT_ONCE):
                part = batch.slice(a, b - a)
                marks = [np.frombuffer(m.as_buffer(), "<u8") for m in part.column("checkpoints")]
                ids = huffman.decode_blocks(
                    part.column("codes").to_pylist(), marks, sizes[a:b], table
                )
                columns = [
                    part.column("position"),
                    part.column("doc_id"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                ]
                names = ["position", "doc_id", "n_tokens", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array([x.tobytes() for x in ids], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    fields = "position bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    return spark.read.parquet(f"{folder}/blocks").mapInArrow(
        decode, fields + (", ids binary" if keep_ids else "")
    )
