"""Chat formatting: conversations as training text with a loss mask, and back.

The turns of a conversation are sorted, and neighbouring turns of one role
share a block. Blocks look like this::

    [INST]user[TURN]first text[TURN]second text[/INST]answer</s>

An assistant's block has only its texts and ``</s>``; any other role stands
before its texts. What looks like one of these control strings inside a text
gets a backslash after its first character, and one more if it has some there
already, so every text can be read back exactly.

The text is kept as ``segments``: pieces whose concatenation it is, each with
``loss``, which says whether a model learns to write it. Exactly the texts of
the assistant are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
OPEN, CLOSE, TURN, END = "[INST]", "[/INST]", "[TURN]", "</s>"
_TAIL = r"(/?INST\]|TURN\]|/s>)"  # of a control string, after its first character


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _TAIL, "$1$2$3")


def _segment(text: Column | str, loss: bool) -> Column:
    return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(loss).alias("loss"))


def _block_segments(block: Column) -> Column:
    """The segments of neighbouring turns of one role."""
    texts = F.transform(block, lambda t: escape(t["text"]))
    learned = F.transform(texts, lambda text, i: F.array(
        _segment(text, True), _segment(F.when(i + 1 == F.size(block), END).otherwise(TURN), False)))
    role = escape(F.get(block, F.lit(0))["role"])
    context = F.concat(F.lit(OPEN), role, F.lit(TURN), F.array_join(texts, TURN), F.lit(CLOSE))
    return F.when(F.get(block, F.lit(0))["role"] == ASSISTANT, F.flatten(learned)).otherwise(F.array(_segment(context, False)))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``segments``, from rows of conv_id, turn, role and text.

    Null roles and texts are empty. Turns without a number come first, those of
    one number are ordered by role and text, and repeated rows are turns of
    their own. Rows without a conv_id form one conversation. A conversation is
    one training example and one row here, so it must stay below 2 GB.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def role(i: Column) -> Column:
        return F.get("turns", i)["role"]

    opens = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    cut = sorted_turns.select("conv_id", "turns", opens.alias("opens"))
    blocks = F.transform("opens", lambda start, j: F.slice(
        "turns", start + 1, F.coalesce(F.get("opens", j + 1), F.size("turns")) - start))
    return cut.select("conv_id", blocks.alias("blocks")).select(
        "conv_id", F.flatten(F.transform("blocks", _block_segments)).alias("segments"))


def _block_turns(block: Column) -> Column:
    """Role and text of each turn of a block."""
    learned = F.split(F.regexp_replace(block, f"{END}$", ""), r"\[TURN\]")
    context = F.split(F.regexp_replace(block, r"^\[INST\]|\[/INST\]$", ""), r"\[TURN\]")
    return F.when(
        block.endswith(END), F.transform(learned, lambda t: F.struct(F.lit(ASSISTANT).alias("role"), unescape(t).alias("text")))
    ).otherwise(F.transform(
        F.slice(context, 2, F.size(context)),
        lambda t: F.struct(unescape(F.get(context, F.lit(0))).alias("role"), unescape(t).alias("text"))))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: conv_id, ``text`` as a model sees it, ``turns`` (role, text) and ``learned``.

    ``turns`` is parsed from the text alone; ``learned`` joins all text under the
    loss mask, without its escapes.
    """
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    blocks = F.filter(F.split("text", r"(?<=\[/INST\])|(?<=</s>)"), lambda b: b != "")
    return formatted.select("conv_id", text.alias("text"), learned.alias("learned")).select(
        "conv_id", "text", F.flatten(F.transform(blocks, _block_turns)).alias("turns"), "learned")
