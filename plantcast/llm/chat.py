"""Conversations as marked-up training text that reads back exactly.

A turn is ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Each rendered
turn is parsed again; where the parser does not return the source, the turn is rendered
with its control strings escaped, which always reads back. All steps are DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_CHUNK = 256


def _escape(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, and ``<\|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of rendered text: role, text and whether the loss covers the text.

    A turn that breaks the grammar, such as one with a bare ``<|`` in its text, has a
    null text.
    """

    def turn(piece: Column) -> Column:
        line_end = F.instr(piece, "\n")
        role = F.try_url_decode(F.substr(piece, F.lit(1), line_end - 1))
        body = F.substr(piece, line_end + 1)
        raw = F.substring_index(body, "<|", 1)
        text = F.when(F.concat(raw, F.lit(END)) == body, _unescape(raw))
        return F.struct(role.alias("role"), text.alias("text"), (role == TRAINED_ROLE).alias("trained"))

    pieces = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.filter(pieces, lambda _, i: i > 0), turn)


def render_turn(role: Column, text: Column) -> Column:
    """A turn's markup, escaped only where plain markup would not read back."""

    def reads_back(rendered: Column) -> Column:
        turns = parse_turns(rendered)
        same = F.transform(turns, lambda t: t["role"].eqNullSafe(role) & t["text"].eqNullSafe(text))
        return same == F.array(F.lit(True))

    plain, escaped = _render(role, text), _render(F.url_encode(role), _escape(text))
    return (
        F.when(reads_back(plain), plain)
        .when(reads_back(escaped), escaped)
        .otherwise(F.raise_error(F.lit("a turn does not read back from its markup")).cast("string"))
    )


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """conv_id and the formatted text of each conversation, its rows ordered by turn.

    Null roles and texts count as empty. Rows with equal turn numbers are ordered by
    their markup, and repeated rows stay repeated turns. Turns are rendered row by row
    and joined in stretches, so a long conversation is not formatted in one task.
    """
    rendered = turns.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).select("conv_id", "turn", render_turn(F.col("role"), F.col("text")).alias("markup"))
    chunk = F.floor(F.col("turn") / TURNS_PER_CHUNK).alias("turn")

    def joined(rows: DataFrame, *keys) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct("turn", "markup")))
        text = F.array_join(F.transform(parts, lambda p: p["markup"]), "")
        return rows.groupBy(*keys).agg(text.alias("markup"))

    chunks = joined(rendered.withColumn("chunk", chunk), "conv_id", "chunk")
    whole = joined(chunks.withColumnRenamed("chunk", "turn"), "conv_id")
    return whole.withColumnRenamed("markup", "formatted")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """conv_id, formatted and the turns parsed from it."""
    return formatted.withColumn("turns", parse_turns(F.col("formatted")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each conversation's turns and loss text, read back."""
    turns = F.col("turns")
    every = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter(turns, lambda t: t["trained"]), lambda t: t["text"])
    return (
        read_conversations(formatted)
        .withColumn("loss_text", F.array_join(loss, ""))
        .select(
            "conv_id",
            F.size(turns).cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(every, ""), 256).alias("turns_sha256"),
            F.length("loss_text").cast("bigint").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
