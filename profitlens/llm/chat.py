"""Chat formatting with typed content parts, in DataFrame functions only.

Every message is a list of parts: text, image, audio or document. A text part
contributes its text; any other part contributes a placeholder, and its
reference and expanded token count are recorded beside the conversation.

A formatted turn reads ``### role: text</turn>`` and a line break. Strings in
texts that could pass for the template's own are escaped, so the output can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

#: What is escaped inside texts and roles, in this order; undone in reverse.
ESCAPES = (("\\", "\\b"), ("</turn>", "\\t"), ("### ", "\\h"), ("<|", "\\p"))

#: Tokens that one unit (image tile, second of audio, document page) of a part expands to.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a message; null is an empty text."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))
    return F.array(part).cast(PARTS)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"] == "text", F.lit(True))


def flatten_parts(parts: Column) -> Column:
    """The parts in order as one string: escaped texts, and a placeholder for everything else."""
    return F.array_join(
        F.transform(
            parts,
            lambda p: F.when(_is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(
                F.concat(F.lit("<|"), escape(p["kind"]), F.lit("|>"))
            ),
        ),
        "",
    )


def attachments(parts: Column) -> Column:
    """Kind, reference and expanded token count of every part that is no text; unknown kinds count no tokens."""
    per_unit = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    return F.transform(
        F.filter(parts, lambda p: ~_is_text(p)),
        lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"),
            (F.coalesce(F.try_element_at(per_unit, p["kind"]), F.lit(0)) * F.coalesce(p["units"], F.lit(1))).alias("tokens"),
        ),
    )


def format_chats(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, parts``.

    Returns ``conv_id, segments, attachments, attachment_tokens``. The
    segments' texts in order are the formatted conversation; ``learn`` marks
    those that a model is trained on: what ``learn_role`` says, without the
    template around it. Turns stand in the order of ``turn``, equal ones by role and parts,
    repeated rows are repeated turns. A null role is empty, null parts are none.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    role = F.coalesce("role", F.lit(""))
    turns = messages.select("conv_id", F.struct("turn", role.alias("role"), parts.alias("parts")).alias("message"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    segments = F.flatten(F.transform("messages", lambda m: F.array(
        segment(F.concat(F.lit(TURN_START), F.replace(escape(m["role"]), F.lit(":"), F.lit("\\c")), F.lit(ROLE_END)), F.lit(False)),
        segment(flatten_parts(m["parts"]), m["role"] == learn_role),
        segment(F.lit(TURN_END), F.lit(False)),
    )))
    attached = F.flatten(F.transform("messages", lambda m: attachments(m["parts"])))
    return gathered.select("conv_id", segments.alias("segments"), attached.alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"])
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from a formatted conversation."""
    pieces = F.split(formatted, TURN_END)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(F.substr(t, F.lit(len(TURN_START) + 1)), ROLE_END, 1), F.lit("\\c"), F.lit(":"))).alias("role"),
        unescape(F.substr(t, F.locate(ROLE_END, t) + F.lit(len(ROLE_END)))).alias("text"),
    ))


def chat_digest(formatted: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from its formatted text and loss mask.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text to learn from.
    """
    whole = formatted.select("conv_id", "segments", formatted_text(F.col("segments")).alias("formatted"))
    read = whole.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("bigint").alias("formatted_chars"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
