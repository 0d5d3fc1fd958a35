r"""Chat conversations as training text, in a grammar that reads them back.

    conversation = { turn }
    turn         = "<|im_start|>" role "\n" text "<|im_end|>" "\n"

A role or text may not hold a control string such as <|im_end|> itself. Every
turn is rendered and parsed again; where that does not give the source, its
content is escaped: a backslash behind the "<" of each control string, or one
more where there are some. The parser takes one away, so any text comes back as
it was, those with backslashes of their own included.

All of it is DataFrame functions. Turns are rendered and checked one by one;
only then are those of a conversation, which is one training example, joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break in a role, which ends at the first one.
_BREAK = "<|newline|>"
_CONTROL = r"<\|\w++\|>"
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<(\\*+)\|(\w++)\|>"), F.lit(r"<\\$1|$2|>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<\\(\\*+)\|(\w++)\|>"), F.lit(r"<$1|$2|>"))


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parse(conversation: Column) -> Column:
    """The turns (role, text) of a rendered conversation, or null if it is not in the grammar."""
    pieces = F.split(conversation, rf"\Q{END}\E\n", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(role) + 2)
        plain_role = F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(_BREAK), F.lit("\n"))
        valid = piece.startswith(START) & piece.contains("\n") & ~plain_role.rlike(_CONTROL) & ~text.rlike(_CONTROL)
        return F.when(valid, F.struct(unescaped(plain_role).alias("role"), unescaped(text).alias("text")))

    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)
    return F.when((F.element_at(pieces, -1) == "") & ~F.exists(turns, lambda t: t.isNull()), turns)


def settled(role: Column, text: Column) -> Column:
    """``role`` and ``text`` as they are to be rendered: the first of these forms that is read back as the source."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    safe_role = F.replace(escaped(role), F.lit("\n"), F.lit(_BREAK))
    result = F.raise_error(F.lit("a turn cannot be read back"))
    for r, t in ((safe_role, escaped(text)), (role, escaped(text)), (role, text)):
        result = F.when(parse(rendered(r, t)).eqNullSafe(source), F.struct(r.alias("role"), t.alias("text"))).otherwise(result)
    return result


def formatted(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key and ``segments`` (text, loss), which joined in their order are its training text.

    ``loss`` marks what the model learns to write: the texts of the assistant,
    without the control strings around them. A null role or text is an empty
    one. Turns with the same number, repeated rows included, all stay, ordered
    by role and text; those without a number come first. Rows without a key
    form a conversation. Other columns are not read.
    """
    content = settled(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    turns = rows.select(F.col(conversation).alias("conversation"), F.struct(F.col(turn).alias("turn"), content.alias("content")).alias("turn"))

    def segments(t: Column) -> Column:
        role, text = t["content"]["role"], t["content"]["text"]
        parts = [(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)), (text, role == LEARNT_ROLE), (F.lit(f"{END}\n"), F.lit(False))]
        return F.array(*[F.struct(x.alias("text"), loss.alias("loss")) for x, loss in parts])

    joined = turns.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return joined.select(F.col("conversation").alias(conversation), F.flatten(F.transform("turns", segments)).alias("segments"))


def digests(conversations: DataFrame) -> DataFrame:
    """What a reader of ``formatted`` finds: turns, the text under the loss mask, and digests of both."""
    key = conversations.columns[0]
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    whole = conversations.select(key, F.concat_ws("", F.col("segments.text")).alias("whole"), F.concat_ws("", learnt).alias("learnt"))
    read = whole.select(key, "learnt", F.length("whole").alias("formatted_chars"), parse(F.col("whole")).alias("turns"))
    sha = lambda value: F.sha2(value.cast("binary"), 256)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        key, F.size("turns").cast("long").alias("n_turns"), sha(F.concat_ws("", turns)).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), sha(F.col("learnt")).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
