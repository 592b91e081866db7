r"""Render conversations for chat training so that they can be read back exactly.

A turn is rendered as ``### role: text``, a line break and ``</turn>``. A text
may hold those markers itself. Every conversation is therefore read back with
the parser that readers of the output use and compared with its source; where
the two differ, the markers inside its texts are escaped with a backslash, which
the parser takes off again. A marker that already follows backslashes gets one
more, so the escape is reversible at any depth. A real marker never follows a
backslash: it begins the output or follows a line break.

Roles are percent-encoded, which leaves plain names as they are. Everything is
built from column functions. One conversation is one training example, so its
turns are held together in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.columns import sums_before

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "\n</turn>\n"
MARKER = "(?:### |</turn>)"


def escape(text: Column) -> Column:
    """``text`` with one backslash more before every marker and the backslashes it follows."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{MARKER})", r"\\$1")


def unescape(text: Column) -> Column:
    """Reverse of :func:`escape`."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{MARKER})", "$1")


def _render(turns: Column, escaped: bool) -> Column:
    def one(turn: Column) -> Column:
        text = escape(turn["text"]) if escaped else turn["text"]
        return F.concat(F.lit(OPEN), F.url_encode(turn["role"]), F.lit(AFTER_ROLE), text, F.lit(CLOSE))

    return F.array_join(F.transform(turns, one), "")


def parse(rows: DataFrame, formatted: str, turns: str) -> DataFrame:
    """Adds the column ``turns``, read from the rendered conversation in ``formatted``.

    Each turn has its role and text, and ``start`` (from 0) and ``length`` of the
    escaped text in the output, in code points. A turn ends at its first marker
    that is not escaped; what follows up to the next turn is not part of it.
    """
    blocks = F.col("__blocks")

    # Each step is a column of its own, so that it is computed once per row.
    def cut(block: Column) -> Column:
        role = F.substring_index(block, AFTER_ROLE, 1)
        body = F.substr(block, F.length(role) + len(AFTER_ROLE) + 1)
        inside = F.element_at(F.split(body, r"\n(?<!\\)</turn>|(?<!\\)</turn>", 2), 1)
        return F.struct(role.alias("role"), inside.alias("inside"), F.length(block).alias("size"))

    def place(part: Column, before: Column) -> Column:
        return F.struct(
            F.url_decode(part["role"]).alias("role"),
            unescape(part["inside"]).alias("text"),
            (before + len(OPEN) + F.length(part["role"]) + len(AFTER_ROLE)).cast("bigint").alias("start"),
            F.length(part["inside"]).cast("bigint").alias("length"),
        )

    return (
        rows.withColumn("__blocks", F.split(formatted, rf"(?<!\\){OPEN}", -1))
        .withColumn("__parts", F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), cut))
        .withColumn("__before", sums_before(F.transform("__parts", lambda part: part["size"] + len(OPEN))))
        .withColumn(turns, F.zip_with("__parts", "__before", place))
        .drop("__blocks", "__parts", "__before")
    )


def _same(parsed: Column, turns: Column) -> Column:
    def bare(turn: Column) -> Column:
        return F.struct(turn["role"].alias("role"), turn["text"].alias("text"))

    return F.transform(parsed, bare) == F.transform(turns, bare)


def format_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One rendered conversation per ``id``.

    Output: ``id``, ``formatted`` and ``turns`` (what :func:`parse` reads back:
    role, text, start, length). Rows are ordered by turn, then role and text, so
    repeated turns are kept in a fixed order; null turns come first. Null roles
    and texts count as empty, a null id is a conversation of its own, and an
    empty table gives no rows. Other columns are not read.
    """
    turn = F.struct(
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("source"))
    plain = parse(grouped.withColumn("plain", _render(F.col("source"), escaped=False)), "plain", "read")
    formatted = F.when(_same(F.col("read"), F.col("source")), F.col("plain")).otherwise(_render(F.col("source"), escaped=True))
    checked = parse(plain.select("id", "source", formatted.alias("formatted")), "formatted", "turns")
    lost = F.raise_error(F.concat(F.lit("conversation cannot be read back: "), F.col("id").cast("string")))
    return checked.select(
        "id", "formatted", F.when(_same(F.col("turns"), F.col("source")), F.col("turns")).otherwise(lost).alias("turns")
    )


def loss_text(formatted: Column, turns: Column, role: str = "assistant") -> Column:
    """The texts that a model is trained on, read from the output at their positions."""
    spans = F.filter(turns, lambda t: t["role"] == role)
    return F.array_join(
        F.transform(spans, lambda t: unescape(F.substr(formatted, (t["start"] + 1).cast("int"), t["length"].cast("int")))), ""
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formatted conversations summed up by counts and digests of what can be read back from them."""
    done = format_conversations(rows)
    whole = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = done.withColumn("loss", loss_text(F.col("formatted"), F.col("turns")))
    return loss.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(whole, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
