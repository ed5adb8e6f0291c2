"""Training corpus pipeline: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, as written to the shared
folder. All but the last return the columns of the documents table; source mixing adds
the place of each document in the training order, which packing follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm import line_dedup, mixing, packing, quality, simhash
from plantcast.llm.storage import stored
from plantcast.llm.tokens import default_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines found in ten or more documents; n_chars, if there is one, follows the text."""
    cleaned = line_dedup.drop_shared_lines(docs, min_docs=10)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    new = {c: value.cast(docs.schema[c].dataType) for c, value in new.items() if c in docs.columns}
    return cleaned.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources, at most twice each, so that sources even out.

    Reading by (block, place) gives the mixed order. Columns of the documents with these
    names give way to it.
    """
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("block", "place")]
    return mixing.mix_sources(docs, max_repeats=2.0).select(*kept, "block", "place")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2,048, numbered in the mixed order."""
    return packing.pack_documents(docs, default_tokenizer_path(), 2048, order_cols=("block", "place"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
