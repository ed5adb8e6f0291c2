"""URL filtering by host and path rules, and by a character language model beyond them.

URLs that the rules allow and block train one variable-order Markov model each. A model
predicts a character from the longest context that is common enough, and smooths it with
the shorter ones. Other URLs are judged by the difference of the two log-likelihoods per
character, against the threshold that best parts the URLs with a rule.

Both models are one table of character sequences with the amount that each adds to the
difference, so a URL's score is a sum over its sequences. All steps are DataFrame
functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.llm.storage import stored

#: Longest sequence: a character and the context before it.
LONGEST = 5
#: A sequence is kept from this share of a class's characters on, both classes' shares
#: added. So no length has more than 2 / MIN_SHARE sequences, whatever the data.
MIN_SHARE = 1e-4
#: Characters that a shorter context's prediction counts for.
PRIOR = 10.0
#: Scores are whole millionths, so that sums do not depend on the order of rows.
MICRO = 1_000_000
#: Printable ASCII characters, lower-case letters and one digit, and a sign for the rest.
ALPHABET = 60
#: Thresholds are tried at thousandths of a score, up to this one.
HIGHEST_SCORE = 10


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a path, query or fragment, and the path.

    Both are empty for a null URL and for one without ``://``. Of the host, A-Z are lower-cased.
    """

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its text and whether it allows; or null."""
    fitting = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, allow: boolean>")


def sequences(url: Column, longest: int = LONGEST) -> Column:
    """Every sequence of 1 to ``longest`` characters that ends at a character of the URL."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"[^\x21-\x7E]", "^")
    plain = F.regexp_replace(plain, "[0-9]", "0")
    letters = F.split(F.concat(F.lit("^" * (longest - 1)), plain), "")

    def ends(letters: Column) -> Column:
        def at(i: Column) -> Column:
            return F.array(*[F.concat(*[F.get(letters, i - k) for k in reversed(range(n))]) for n in range(1, longest + 1)])

        return F.flatten(F.transform(F.sequence(F.lit(longest - 1), F.size(letters) - 1), at))

    # the letters are split once per URL
    found = F.transform(F.array(letters), ends)[0]
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(found)


def fit_ratio(labelled: DataFrame, longest: int = LONGEST, min_share: float = MIN_SHARE) -> DataFrame:
    """sequence, weight: what each common sequence adds to a URL's score, in millionths.

    ``labelled`` has columns url and allow. The weights of a sequence and of its ends add
    up to the log-ratio of its last character's chances after its context in allowed and
    in blocked URLs. The result is empty where one class is.
    """
    ends = labelled.select("allow", F.explode(sequences(F.col("url"), longest)).alias("sequence"))
    counts = ends.groupBy("sequence").agg(
        F.count_if("allow").cast("double").alias("allowed"), F.count_if(~F.col("allow")).cast("double").alias("blocked")
    )
    counts = stored(counts, "url-sequences")
    chars = counts.where(F.length("sequence") == 1).agg(F.sum("allowed"), F.sum("blocked")).first()
    if not (chars[0] and chars[1]):
        return counts.select("sequence", F.lit(0).cast("bigint").alias("weight")).limit(0)
    share = F.col("allowed") / chars[0] + F.col("blocked") / chars[1]
    before = F.expr("substring(sequence, 1, length(sequence) - 1)")
    contexts = counts.groupBy(before.alias("context")).agg(
        F.sum("allowed").alias("allowed_here"), F.sum("blocked").alias("blocked_here")
    )
    # a kept sequence's ends are at least as common, so they are kept as well
    kept = counts.where(share >= min_share).withColumn("context", before)
    kept = stored(kept.join(contexts, "context"), "url-contexts")

    level = None
    found = []
    for n in range(1, longest + 1):
        rows = kept.where(F.length("sequence") == n)
        if level is None:
            rows = rows.withColumns({f"{c}_shorter": F.lit(1.0 / ALPHABET) for c in ("allowed", "blocked")})
        else:
            shorter = level.select(
                F.col("sequence").alias("end"), *[F.col(f"{c}_chance").alias(f"{c}_shorter") for c in ("allowed", "blocked")]
            )
            rows = rows.join(shorter, F.expr("substring(sequence, 2)") == F.col("end"))
        chances = {
            f"{c}_chance": (F.col(c) + PRIOR * F.col(f"{c}_shorter")) / (F.col(f"{c}_here") + PRIOR)
            for c in ("allowed", "blocked")
        }
        level = stored(rows.withColumns(chances), "url-level")
        ratio = F.log(F.col("allowed_chance") / F.col("blocked_chance"))
        known = F.log(F.col("allowed_shorter") / F.col("blocked_shorter"))
        found.append(level.select("sequence", F.round((ratio - known) * MICRO).cast("bigint").alias("weight")))
    return stored(reduce(DataFrame.unionByName, found), "url-model")


def with_score(urls: DataFrame, model: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Adds ``score``, the log-likelihood difference per character, to rows with a url and a row number."""
    # only the number is repeated for each sequence, as URLs can be long
    each = urls.select("row", F.explode(sequences(F.col("url"), longest)).alias("sequence"))
    # at most 2 * LONGEST / MIN_SHARE short rows
    known = each.join(F.broadcast(model), "sequence").groupBy("row").agg(F.sum("weight").alias("total"))
    size = F.length("url") * F.lit(float(MICRO))
    return urls.join(known, "row", "left").select(*urls.columns, F.coalesce(F.col("total") / size, F.lit(0.0)).alias("score"))


def best_threshold(scored: DataFrame) -> float | None:
    """The score from which on URLs are best allowed, from rows with columns allow and score.

    It has the greatest sum of the allowed URLs' share from it on and the blocked ones'
    share below it, and lies in the middle of the gap there; null without URLs of both kinds.
    """
    step = F.floor(F.greatest(F.least(F.col("score"), F.lit(HIGHEST_SCORE)), F.lit(-HIGHEST_SCORE)) * 1000)
    steps = scored.groupBy(step.alias("step")).agg(
        F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked")
    )
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    gain = F.try_divide(F.sum("blocked").over(below), F.sum("blocked").over(everything)) - F.try_divide(
        F.sum("allowed").over(below), F.sum("allowed").over(everything)
    )
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, "step")) / 2000
    best = steps.withColumns({"gain": F.coalesce(gain, F.lit(0.0)), "middle": middle}).agg(
        F.max_by("middle", F.struct("gain", -F.col("step"))), F.sum("allowed"), F.sum("blocked")
    )
    threshold, allowed, blocked = best.first()
    return threshold if allowed and blocked else None


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict and score: one row per row of ``pages``.

    The longest fitting rule decides. URLs without one are allowed when their score
    reaches the threshold; all are when the rules allow none or block none. A null or
    empty URL fits no rule and has score 0. Repeated rows are judged and counted each.
    """
    host, path = host_and_path(F.col(url_col))
    fits = longest_rule(F.col("host"), F.col("path"), rules)
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fits", fits).select(
        F.monotonically_increasing_id().alias("row"), "page_id", "url", "host", "path", "fits.rule", "fits.allow"
    )
    urls = stored(urls, "urls")
    model = fit_ratio(urls.where(F.col("allow").isNotNull()))
    scored = stored(with_score(urls, model), "url-scores")
    threshold = best_threshold(scored.where(F.col("allow").isNotNull()))
    likely = F.lit(True) if threshold is None else F.col("score") >= threshold
    verdict = F.when(F.coalesce("allow", likely), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
