"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all sources equal)
and 1 (natural shares). The exponent is bisected to meet a target entropy or a limit on
repetition. The weights are then realised by whole passes over each source in hashed
order and one partial pass cut at the source's token budget, dealt evenly over blocks
that each hold every source at its weight. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.llm.storage import stored

#: Each job halves the range of exponents this many times by trying all inner points.
HALVINGS, JOBS = 5, 4
HASH_BITS = 62


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def _order(*key) -> Column:
    """A pseudo-random place from 0 to 2^62 - 1 for a key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - HASH_BITS)


def find_exponent(
    totals: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None
) -> float:
    """The exponent that meets the target, from a table of tokens by source.

    With ``max_repeats``, the smallest exponent that repeats no source more often, when
    the least repeated source is used once. With ``target_entropy`` (in nats), the
    largest exponent whose weights reach it, or 0 where none does.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    tokens = totals.where("tokens > 0")
    whole = tokens.agg(F.sum("tokens")).first()[0]
    if not whole:
        return 1.0
    log_share, exponent = F.log(F.col("tokens") / F.lit(whole)), F.col("exponent")
    low, high = 0.0, 1.0
    for _ in range(JOBS):
        steps = 1 << HALVINGS
        tried = [low + (high - low) * k / steps for k in range(steps + 1)]
        power = F.exp(exponent * log_share)
        found = (
            tokens.withColumn("exponent", F.explode(F.array(*map(F.lit, tried))))
            .groupBy("exponent")
            .agg(
                (F.log(F.sum(power)) - exponent * F.sum(power * log_share) / F.sum(power)).alias("entropy"),
                F.exp((1 - exponent) * (F.max(log_share) - F.min(log_share))).alias("repeats"),
            )
        )
        flatter = "entropy >= {}".format(target_entropy) if max_repeats is None else f"repeats > {max_repeats}"
        edge = found.where(flatter).agg(F.max("exponent")).first()[0]
        if edge is None:
            return 0.0
        low, high = edge, min(edge + (high - low) / steps, high)
        if low >= high:
            return high
    return low if max_repeats is None else high


def plan_sources(totals: DataFrame, exponent: float, budget: int | None = None) -> DataFrame:
    """Weight, token budget, whole passes and the rest of the budget of each source.

    Without a ``budget`` the mixture is the smallest that uses every document at least
    once. Sources without tokens have weight 0 and pass once.
    """
    share = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    norm, least = totals.agg(F.sum(share), F.max(F.col("tokens") / share)).first()
    whole = float(budget) if budget is not None else (norm or 0.0) * (least or 0.0)
    weighted = totals.withColumn("weight", F.coalesce(share / F.lit(norm or 1.0), F.lit(0.0)))
    weighted = weighted.withColumn("budget", F.round(F.col("weight") * whole).cast("bigint"))
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1)
    return weighted.withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.greatest(F.col("budget") - F.col("passes") * F.col("tokens"), F.lit(0))
    )


def _cuts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """source, cut: how far into its hashed order a source's partial pass goes.

    The order is narrowed by slices of 1/4096 and then again, so only the documents of
    one tiny slice per source are summed one by one.
    """
    left = plan.where("rest > 0").select("source", "rest", F.lit(0).cast("bigint").alias("slice"))
    in_order = Window.partitionBy("left_source").orderBy("part")
    known = 0
    for bits in (12, 24, HASH_BITS):
        left = left.withColumnsRenamed({"source": "left_source", "slice": "left_slice"})
        here = F.shiftrightunsigned("place", HASH_BITS - known) == F.col("left_slice")
        sums = (
            rows.join(left, F.col("source").eqNullSafe(F.col("left_source")) & here)
            .groupBy("left_source", "left_slice", "rest", F.shiftrightunsigned("place", HASH_BITS - bits).alias("part"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("until", F.sum("tokens").over(in_order))
        )
        if bits < HASH_BITS:  # the slice in which the budget runs out, and what is left for it
            left_over = F.col("rest") - F.col("until") + F.col("tokens")
            at = F.min_by(F.struct("part", left_over.alias("rest")), "part").alias("at")
            over = sums.where("until > rest").groupBy(F.col("left_source").alias("source")).agg(at)
            left = stored(over.select("source", "at.rest", F.col("at.part").alias("slice")), "mix-cut")
            known = bits
    before = F.shiftleft("left_slice", HASH_BITS - known) - 1
    fits = F.max(F.when(F.col("until") <= F.col("rest"), F.col("part")))
    return sums.groupBy("left_source", "left_slice").agg(fits.alias("fits")).select(
        F.col("left_source").alias("source"), F.coalesce("fits", before).alias("cut")
    )


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mixture: one row per use of a document, with its place in the training order.

    Returns the input row as struct ``doc`` with source_weight, pass (from 1), block and
    place; reading by (block, place) gives the mixed order. A null source is a source of
    its own. Rows that share an id are used together. Empty documents count no tokens and
    take part in whole passes.
    """
    counted = docs.select(
        F.col(source_col).alias("source"),
        _order(F.lit(seed), F.lit(0), F.col(id_col)).alias("place"),
        count_words(F.col(text_col)).alias("tokens"),
    )
    counted = stored(counted, "mix-documents")
    totals = stored(counted.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    exponent = find_exponent(totals, None if target_entropy is not None else max_repeats, target_entropy)
    plan = stored(plan_sources(totals, exponent, budget), "mix-plan")
    cuts = _cuts(counted, plan)
    cut = plan.join(cuts.withColumnRenamed("source", "cut_source"), F.col("source").eqNullSafe(F.col("cut_source")), "left")
    plan = stored(cut.drop("cut_source", "rest"), "mix-cuts")
    blocks = max(1, -(-(plan.agg(F.sum("budget")).first()[0] or 0) // block_tokens))

    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("doc_source"),
        _order(F.lit(seed), F.lit(0), F.col(id_col)).alias("partial"),
        F.col(id_col).alias("key"),
    ).join(plan, F.col("doc_source").eqNullSafe(F.col("source")))
    last = F.col("passes") + F.when(F.col("partial") <= F.col("cut"), 1).otherwise(0)
    used = rows.where(last > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), last)))
    place = F.when(F.col("pass") > F.col("passes"), F.col("partial")).otherwise(
        _order(F.lit(seed), F.col("pass"), F.col("key"))
    )
    used = used.withColumn("place", place)
    # how far this use lies in all that its source contributes, from 0 to 1
    done = (F.col("pass") - 1 + F.col("place") / float(1 << HASH_BITS)) * F.col("tokens") / F.greatest("budget", "tokens", F.lit(1))
    return used.select(
        "doc",
        F.col("weight").alias("source_weight"),
        "pass",
        F.least(F.floor(done * blocks), F.lit(blocks - 1)).alias("block"),
        "place",
    )
