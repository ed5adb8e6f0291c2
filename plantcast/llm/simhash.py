"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into segments on a ring. Two fingerprints within ``max_bits`` agree
in all but ``max_bits`` segments, and each set of so many segments is a join key. Of the
pairs that meet there, only those go on to the full distance that have a segment from
which every chain of k segments differs in at most k * max_bits / segments bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.components import connected_components
from plantcast.llm.storage import stored

BITS = 64
SEGMENTS = 5
#: Fingerprints that share a key and are compared in pairs. Keys have about 38 bits at a
#: distance of 2, so only clusters of near copies are larger; these are linked through the
#: fingerprints around each member instead.
PAIRED_KEYS = 32


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Words are runs without ASCII white space, A-Z in lower case; shingles count as often
    as they occur, and a shorter text is one shingle. A bit is set when over half of the
    shingles' XXH64 values (seed 42) have it; a text without words gives 0.
    """
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        import numpy as np
        from xxhash import xxh64_intdigest

        out = np.zeros(len(texts), np.uint64)
        for i, text in enumerate(texts):
            words = (text.as_py() or b"").lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            n = min(shingle_words, len(words))
            starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - n + 1]
            spans = zip(starts.tolist(), ends[n - 1 :].tolist(), strict=True)
            hashes = np.fromiter(
                (xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, len(starts)
            )
            ones = np.zeros(BITS, np.int64)
            for at in range(0, len(hashes), 65_536):
                part = hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
            out[i] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
        return pa.array(out.view(np.int64))

    return simhash(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask(chosen, segments: int) -> int:
    """The bits of some segments."""
    cuts = [BITS * k // segments for k in range(segments + 1)]
    return _signed(sum((1 << cuts[s + 1]) - (1 << cuts[s]) for s in chosen))


def _near_pairs(rows: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Pairs that share a key and have a start from which every chain is within its budget."""
    a = rows.select("part", "key", F.col("fingerprint").alias("low"))
    b = rows.select("part", "key", F.col("fingerprint").alias("high"))
    differ = F.col("low").bitwiseXOR(F.col("high"))

    def within(start: int) -> Column:
        chains = [
            F.bit_count(differ.bitwiseAND(F.lit(_mask([(start + i) % segments for i in range(k)], segments))))
            <= k * max_bits // segments
            for k in range(1, segments)
        ]
        return reduce(Column.__and__, chains)

    viable = reduce(Column.__or__, [within(s) for s in range(segments)])
    met = a.join(b, ["part", "key"]).where("low < high").where(viable)
    return met.where(F.bit_count(differ) <= max_bits).select("high", "low")


def _links_by_neighbourhood(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints of crowded keys, without comparing them in pairs.

    Two fingerprints are within ``max_bits`` exactly when some value lies within the half
    (rounded down) of one and the other half (rounded up) of the other. Fingerprints meet
    at those values, each of which has a bounded number around it.
    """

    def masks(bits: int) -> list[int]:
        return [_signed(sum(1 << b for b in c)) for c in combinations(range(BITS), bits)]

    near = [m for k in range(max_bits // 2 + 1) for m in masks(k)]
    far = masks((max_bits + 1) // 2) if max_bits % 2 else []
    flips = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(m in near).alias("near")) for m in near + far])
    met = rows.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint",
        "flip.near",
        F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("value"),
    )
    groups = met.groupBy("value").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("centre"),
        F.collect_set("fingerprint").alias("members"),
    )
    pairs = groups.where("centre IS NOT NULL AND size(members) > 1").select(
        "centre", F.explode("members").alias("member")
    )
    return pairs.where("centre != member").select(
        F.greatest("centre", "member").alias("high"), F.least("centre", "member").alias("low")
    )


def near_links(fingerprints: DataFrame, max_bits: int, segments: int = SEGMENTS) -> DataFrame:
    """Edges (high, low) that connect all distinct fingerprints within ``max_bits``.

    Every linked pair is connected, directly or through others that are linked as well.
    """
    segments = max(segments, max_bits + 1)
    agreeing = [_mask(chosen, segments) for chosen in combinations(range(segments), segments - max_bits)]
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
            for i, m in enumerate(agreeing)
        ]
    )
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("at")).select("fingerprint", "at.*")
    sizes = keyed.groupBy("part", "key").agg(F.count("*").alias("size")).where("size > 1")
    # by its size before the keys are made, Spark would take this side for a small one
    shared = stored(keyed.hint("merge").join(sizes, ["part", "key"]), "shared-keys")
    pairs = _near_pairs(shared.where(F.col("size") <= PAIRED_KEYS), max_bits, segments)
    crowded = shared.where(F.col("size") > PAIRED_KEYS).select("fingerprint").distinct()
    return pairs.unionByName(_links_by_neighbourhood(crowded, max_bits))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id: one row per input row.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; a
    component is named by the smallest document id that links reach. Texts without words
    have fingerprint 0 and link like any other. Exact copies and repeated rows share a
    fingerprint, so only distinct fingerprints are compared.
    """
    printed = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
    )
    printed = stored(printed, "fingerprints")
    distinct = stored(
        printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"
    )
    reached = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(reached, distinct["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row of ``docs`` from each near-duplicate component: the one with the smallest id.

    Rows without an id come last. Rows are told apart by a number of their own, so one of
    several rows that share an id, or have none, is kept as well.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = stored(numbered, "numbered-documents")
    text = F.col("doc")[options.pop("text_col", "text")].alias("text")
    found = near_duplicates(rows.select("row", text), id_col="row", **options)
    ids = rows.select("row", F.col("doc")[id_col].alias("id"))
    members = found.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
