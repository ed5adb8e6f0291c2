"""Document quality rules applied as a short-circuit cascade.

Each rule's cost and rejection rate are measured on a sample; the rules then run in order
of rejections per second of cost, and a document meets no rule after the first that
rejects it. The order changes the work, never the verdict. All measures are built from
DataFrame functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs without ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )


def word_chars(words: Column) -> Column:
    """Code points in all words."""
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda total, w: total + F.length(w))


def symbol_count(text: Column) -> Column:
    """How many of the characters # * $ % & | < > a text holds."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS + "+", ""))).cast("bigint")


def lines_with_words(text: Column) -> Column:
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "",
    )


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(lines_with_words(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hashes of their words. Only texts with an equal pair
    sort their windows to find the places.
    """

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]),
        )

    def places(sorted_windows: Column) -> Column:
        def at(x: Column, i: Column) -> Column:
            same = F.get(sorted_windows, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(
                sorted_windows, i + 1
            )["hash"].eqNullSafe(x["hash"])
            return F.when(same, x["at"])

        return F.array_sort(F.array_compact(F.transform(sorted_windows, at)))

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda s, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW_WORDS))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        numbered = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _let(_let(F.sort_array(numbered), places), covered)
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return (
        F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(_let(_let(hashes, windows), count)).cast("bigint")
    )


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or over a fifth of the words repeated."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def rules(text: Column, words: Column, measured: dict[str, Column] | None = None) -> dict[str, Column]:
    """Conditions that reject a document, by name.

    ``measured`` holds measures that the caller has as columns already; the others are
    computed from the text when their rule is reached.
    """
    m = measured or {}
    n_words = m.get("n_words", F.size(words))
    repeats = m.get("n_repeat_words", repeated_words(words))
    return {
        "too_short": n_words < 10,
        "repeated_words": 100 * repeats > 20 * n_words,
        "symbols": 10 * m.get("n_symbols", symbol_count(text)) > n_words,
        "word_length": ~(m.get("word_chars", word_chars(words)) / F.greatest(n_words, F.lit(1))).between(3, 10),
        "duplicate_lines": 2 * m.get("n_dup_lines", duplicate_lines(text))
        > F.size(lines_with_words(text)),
    }


def order_rules(sample: DataFrame, conditions: dict[str, Column]) -> list[str]:
    """Rule names, most rejections per second first, measured one by one on ``sample``.

    A rule's cost is the time of its filter less that of a filter that does nothing.
    """
    sample = sample.persist()
    total = sample.count()

    def rejected(condition: Column) -> tuple[int, float]:
        runs = []
        for _ in range(3):
            began = time.perf_counter()
            found = sample.where(condition).count()
            runs.append(time.perf_counter() - began)
        return found, min(runs)

    _, idle = rejected(F.rand() < 0)
    gains = {}
    for name, condition in conditions.items():
        found, seconds = rejected(condition)
        gains[name] = found / max(total, 1) / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(conditions, key=lambda name: -gains[name])


def cascade(conditions: dict[str, Column], order: list[str]) -> Column:
    """True for documents that no rule rejects; a rejection ends a document's checks."""
    verdict = F.when(conditions[order[0]], False)
    for name in order[1:]:
        verdict = verdict.when(conditions[name], False)
    return verdict.otherwise(True)


def _framed(docs: DataFrame, text_col: str) -> DataFrame:
    """The input row as struct ``doc``, its text and its words."""
    return docs.select(
        F.struct("*").alias("doc"), F.col(text_col).alias("text"), words_of(F.col(text_col)).alias("words")
    )


def _measured_order(frame: DataFrame, sample_rows: int) -> list[str]:
    rows = frame.select("text").count()
    sample = frame.select("text", "words").sample(min(1.0, sample_rows / max(rows, 1)), seed=7)
    return order_rules(sample, rules(F.col("text"), F.col("words")))


def measure_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Each input row as struct ``doc`` with its measures, base_failed and kept.

    Null and empty texts have no words and fail the base rules. Rows are judged one by
    one, so repeated rows get equal verdicts.
    """
    frame = _framed(docs, text_col)
    order = _measured_order(frame, sample_rows)
    text, words = F.col("text"), F.col("words")
    measured = frame.select(
        "doc",
        "text",
        "words",
        F.size(words).cast("bigint").alias("n_words"),
        word_chars(words).alias("word_chars"),
        symbol_count(text).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    conditions = rules(text, words, {n: F.col(n) for n in names})
    return measured.select(
        "doc",
        *names,
        base_failed(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed"),
        cascade(conditions, order).alias("kept"),
    )


def keep_good(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """The rows of ``docs`` that pass every rule, unchanged."""
    frame = _framed(docs, text_col)
    order = _measured_order(frame, sample_rows)
    text = F.col(text_col)
    # the words are split once per document; a filter on a column of words splits them per rule
    return docs.where(_let(words_of(text), lambda words: cascade(rules(text, words), order)))
