"""Conversations as training texts that can be read back exactly.

Each turn is rendered between control strings and parsed again by the grammar
that readers of the output use. If the parser doesn't give back the very turn,
the turn's text is escaped and tried again. A loss mask marks what the
assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
TURN = "struct<role:string,text:string>"


def escaped(text: Column) -> Column:
    """Put a backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Take one backslash from between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def written_role(role: Column) -> Column:
    """A role on one line without control strings."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def read_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def header(role: Column) -> Column:
    return F.concat(F.lit(START), written_role(role), F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, or null if it breaks the grammar: a start
    mark, the role, a line break, the text and an end mark, any number of
    times."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        right = piece.endswith(END) & ~body.contains(END.strip())
        return F.when(right, F.struct(read_role(role).alias("role"), unescaped(body).alias("text")).cast(TURN))

    turns = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)
    return F.when((pieces[0] == "") & ~F.exists(turns, lambda t: t.isNull()), turns)


def safe_text(role: Column, text: Column) -> Column:
    """``text``, escaped if the parser needs it to give back this turn."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")).cast(TURN))
    out = F.raise_error(F.lit("a turn can't be read back"))
    for attempt in (escaped(text), text):
        out = F.when(parse_turns(F.concat(header(role), attempt, F.lit(END))) == source, attempt).otherwise(out)
    return out


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans``, the ``start`` (from 0) and
    ``length`` in characters of each assistant text in ``formatted``.

    Rows are turns in the order of ``turn``; rows with equal numbers follow by
    role and text, and repeated rows are turns of their own. Null texts and
    roles are empty. Rows without ``conv_id`` make one conversation. Without
    rows there is no conversation.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    turns = conversations.select("conv_id", "turn", role, text)
    turns = turns.withColumn("body", safe_text(F.col("role"), F.col("text")))
    head, order = header(F.col("role")), Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("rendered", F.concat(head, F.col("body"), F.lit(END))).withColumn("number", F.row_number().over(order))
    up_to = F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = (up_to - F.length("rendered") + F.length(head)).cast("int")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), F.length("body").alias("length")))
    turns = turns.select("conv_id", "number", "rendered", span.alias("span"))
    parts = F.array_sort(F.collect_list(F.struct("number", "rendered")))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(parts, lambda p: p["rendered"]), "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, taken from
    formatted conversations alone."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform("loss_spans", lambda s: unescaped(F.col("formatted").substr(s["start"] + 1, s["length"])))
    read = formatted.withColumns({"turns": parse_turns(F.col("formatted")), "learned": F.array_join(masked, "")})
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
