"""Named jobs over a folder of tables; each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm import chat, line_dedup, mixing, packing, quality, simhash, token_store, topk, toxicity, warc
from plantcast.llm.clustering import cluster_vectors
from plantcast.llm.divergence import source_divergence
from plantcast.llm.tokens import default_tokenizer_path
from plantcast.llm.url_filter import UrlRule, judge_urls
from plantcast.session import workspace_dir

#: Hosts and paths that are allowed or blocked whatever their text.
URL_RULES = [
    UrlRule(True, "com"),
    UrlRule(False, "example.com", "/en/"),
    UrlRule(True, "www.example.com", "/en/"),
    UrlRule(False, "net", "/es/"),
    UrlRule(False, "net", "/fr/"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def shared_lines_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines found in ten or more documents dropped: counts and a digest of what is left."""
    cleaned = line_dedup.drop_shared_lines(_table(spark, sf_dir, "documents"), min_docs=10)
    return cleaned.select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def archive_records(spark: SparkSession, arc_folder: str, number_header: str) -> DataFrame:
    """Legacy archives converted to WARC in a new folder, and the records read back."""
    folder = workspace_dir(spark, "warc")
    warc.convert_arc(spark, arc_folder, folder, number_header)
    return warc.read_warc(spark, folder, with_payload=False).select(
        "number", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity grade by a model fitted on the labelled ones."""
    docs = _table(spark, sf_dir, "documents")
    return toxicity.grade_toxicity(docs, toxicity.train_severity(docs, _table(spark, sf_dir, "labels")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), default_tokenizer_path(), 2048)


def largest_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten largest products of every hundredth vector with all others."""
    return topk.top_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a mixture that repeats no source more than twice, in its order."""
    mixed = mixing.mix_sources(_table(spark, sf_dir, "documents"), max_repeats=2.0)
    return mixed.select("doc.doc_id", "doc.source", "source_weight", "pass", "block", "place")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text."""
    return chat.conversation_digests(chat.format_conversations(turns))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place and digest in a compressed token store, read back from it."""
    folder = workspace_dir(spark, "token-store")
    token_store.write_token_store(_table(spark, sf_dir, "documents"), folder, default_tokenizer_path())
    digests = token_store.read_token_store(spark, folder, keep_ids=False)
    return digests.join(token_store.token_starts(spark, folder), "position").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.measure_quality(_table(spark, sf_dir, "documents")).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def divergent_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source's words lie from those of its language and its other sources."""
    return source_divergence(_table(spark, sf_dir, "documents"), min_docs=30, top_terms=50)


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rules or else by its characters."""
    return judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector of 64 components with its cluster of eight and its distance."""
    return cluster_vectors(_table(spark, sf_dir, "embeddings"), k=8, rounds=10, dims=64)
