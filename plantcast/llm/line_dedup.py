"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

The runs work like a log-structured index. Each batch of documents adds a sorted run of
(line hash, number of documents); when a level holds enough runs they are merged into one
run of the next level. Hashes that reach the document limit move to settled runs, and
every later batch merge-anti-joins those first, so settled lines are never counted again.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.storage import stored


class LineRuns:
    """Runs of (line_hash, n_docs), each stored once in the order of its hashes."""

    def __init__(self, min_docs: int, runs_per_level: int = 2):
        self.min_docs = min_docs
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []
        self.settled: list[DataFrame] = []

    @staticmethod
    def _write(rows: DataFrame) -> DataFrame:
        # plain files: over a union of bucketed tables, equal hashes were summed run by run
        return stored(rows.sortWithinPartitions("line_hash"), "line-run")

    def add(self, lines: DataFrame) -> None:
        """Adds a batch: one ``line_hash`` row per document and distinct line."""
        counts = lines.groupBy("line_hash").agg(F.count("*").alias("n_docs"))
        if self.settled:
            # stored first, or Spark would join the single rows and gather those of a common line
            counts = stored(counts, "line-counts")
        for run in self.settled:
            counts = counts.join(run.hint("merge"), "line_hash", "left_anti")
        self._place(self._write(counts), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merge(full), level + 1)

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        """Sums the runs, settles hashes that reached the limit and keeps the others."""
        merged = reduce(DataFrame.unionByName, runs).groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))
        merged = self._write(merged)
        reached = F.col("n_docs") >= self.min_docs
        self.settled.append(self._write(merged.where(reached)))
        return self._write(merged.where(~reached))

    def frequent(self) -> DataFrame:
        """Every ``line_hash`` found in at least ``min_docs`` documents so far.

        ``n_docs`` counts the documents until the hash was settled.
        """
        left = [run for level in self.levels for run in level]
        if len(left) > 1 or (left and not self.settled):
            self.levels = [[] for _ in self.levels] + [[self._merge(left)]]
        return reduce(DataFrame.unionByName, self.settled)


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip().lower()


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int = 1) -> DataFrame:
    """doc_id, line_hash (128 bits): one row per document and distinct line key."""

    def split(batches):
        for batch in batches:
            ids, hashes = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys = {line_key(x) for x in (text.as_py() or b"").split(b"\n")}
                kept = [
                    hashlib.blake2b(k, digest_size=16).digest()
                    for k in keys
                    if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars
                ]
                hashes += kept
                ids += [doc_id] * len(kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["doc_id", "line_hash"]
            )

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return texts.mapInArrow(split, "doc_id bigint, line_hash binary")


def _without_lines(text: Column, dropped: Column) -> Column:
    """n_lines, n_dropped and the text that is left, for each text and its dropped hashes."""
    kind = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])

    @F.arrow_udf("struct<n_lines: bigint, n_dropped: bigint, text: string>")
    def rewrite(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, hashes.to_pylist(), strict=True):
            lines = (text.as_py() or b"").split(b"\n")
            kept = lines
            if gone:
                gone = set(gone)
                kept = [
                    x
                    for x in lines
                    if hashlib.blake2b(line_key(x), digest_size=16).digest() not in gone
                ]
            left = b"\n".join(kept).decode("utf-8", "replace")
            out.append((len(lines), len(lines) - len(kept), left))
        return pa.array([dict(zip(kind.names, x, strict=True)) for x in out], kind)

    return rewrite(text.cast("binary"), dropped)


def _with_frequent_lines(hashed: DataFrame, frequent: DataFrame) -> DataFrame:
    """The rows of ``hashed`` whose line is frequent, found without gathering a line's rows.

    Lines with a thousandth of all rows are fewer than a thousand, so they are broadcast;
    only the other lines' rows are shuffled by hash.
    """
    share = hashed.count() / 1000
    common = F.broadcast(frequent.where(F.col("n_docs") > share))
    rest = hashed.join(common, "line_hash", "left_anti")
    rare = frequent.where(F.col("n_docs") <= share).hint("merge")
    return hashed.join(common, "line_hash", "left_semi").unionByName(rest.join(rare, "line_hash", "left_semi"))


def drop_shared_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drops every line whose key occurs in at least ``min_docs`` documents.

    Keys ignore ASCII white space at the ends and the case of A-Z; keys shorter than
    ``min_chars`` are never dropped. Returns the input row as struct ``doc`` with
    n_lines, n_dropped and kept_text. Null and empty texts are one empty line. Each row
    counts as a document of its own, repeated rows included.
    """
    hashed = line_hashes(docs, id_col, text_col, min_chars)
    hashed = stored(hashed.withColumn("batch", F.spark_partition_id() % batches), "line-hashes")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(hashed.where(F.col("batch") == batch))
    hits = _with_frequent_lines(hashed, runs.frequent())
    hits = stored(hits.groupBy("doc_id").agg(F.collect_set("line_hash").alias("dropped")), "line-hits")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("bigint").alias("key"))
    # one plan at every size: hits grow with the documents, so they are never broadcast
    found = rows.join(hits.hint("merge"), rows["key"].eqNullSafe(hits["doc_id"]), "left")
    result = _without_lines(F.col("doc")[text_col], F.col("dropped"))
    return found.select("doc", result.alias("result")).select(
        "doc", "result.n_lines", "result.n_dropped", F.col("result.text").alias("kept_text")
    )
