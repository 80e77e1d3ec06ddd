"""Chat formatting: conversations as one training string with a loss mask.

A conversation's turns are collected as structs and sorted, adjacent turns of
one role are merged into a message, and messages are concatenated, all with
Spark expressions.  Every turn stays recognisable: turns merged into one
message are joined by a control string, and control strings that occur inside
texts are escaped, so ``read_back`` returns the original turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_OPEN = "<|start_header_id|>"
ROLE_CLOSE = "<|end_header_id|>\n\n"
SAME_ROLE = "<|next_part|>"
MESSAGE_END = "<|eot_id|>"

# What could be read as a control string of common chat templates: "<|...", "<s>", "</s>",
# "[INST]" and "[/INST]".  A backslash after the bracket disarms it; one more is added to
# strings that already carry backslashes there, which makes the escape reversible.
_CONTROL_TAIL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAIL, "$1$2$3")


def _messages(turns: Column) -> Column:
    """Merge adjacent turns of one role: an array of (role, texts)."""
    starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1),
                      lambda i: (i == 0) | (turns[i]["role"] != turns[F.greatest(i - 1, F.lit(0))]["role"]))
    return F.transform(starts, lambda start, k: F.struct(
        turns[start]["role"].alias("role"),
        F.transform(F.slice(turns, start + 1,
                            F.coalesce(F.get(starts, k + 1), F.size(turns)) - start),
                    lambda t: t["text"]).alias("texts")))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments and the formatted text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` is the text in pieces (text, in_loss): exactly the texts of
    ``loss_role`` carry ``in_loss``.  ``formatted`` is their concatenation.
    Turns are ordered by turn number, NULL first, ties by role and text;
    repeated rows stay repeated turns.  A NULL role or text counts as empty.
    """
    ordered = (turns.groupBy("conv_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
                   F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))
    messages = ordered.select("conv_id", _messages(F.col("turns")).alias("messages"))

    def segments(message: Column) -> Column:
        in_loss = message["role"] == loss_role
        control = lambda text: F.struct(text.alias("text"), F.lit(False).alias("in_loss"))
        header = F.concat(F.lit(ROLE_OPEN), escape(message["role"]), F.lit(ROLE_CLOSE))
        parts = F.flatten(F.transform(message["texts"], lambda text, i: F.array(
            control(F.when(i == 0, header).otherwise(F.lit(SAME_ROLE))),
            F.struct(escape(text).alias("text"), in_loss.alias("in_loss")))))
        return F.concat(parts, F.array(control(F.lit(MESSAGE_END))))

    return (messages
            .select("conv_id", F.flatten(F.transform("messages", segments)).alias("segments"))
            .select("conv_id", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, as an array."""
    quoted = lambda text: "\\Q" + text + "\\E"
    messages = F.filter(F.split(formatted, quoted(MESSAGE_END)), lambda m: m != "")

    def turns(message: Column) -> Column:
        role = unescape(F.substring_index(F.substring(message, len(ROLE_OPEN) + 1, 1 << 30), ROLE_CLOSE, 1))
        header = F.length(F.substring_index(message, ROLE_CLOSE, 1)) + len(ROLE_CLOSE)
        body = F.substr(message, header + 1)
        return F.transform(F.split(body, quoted(SAME_ROLE)),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digest of each formatted conversation, read back from the formatted output.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars and loss_sha256 (all text under the loss mask, unescaped)
    and formatted_chars.
    """
    read = formatted.select(
        "conv_id", read_back(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]),
                                 lambda s: unescape(s["text"])), "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    turn_lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
