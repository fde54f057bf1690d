"""Chat formatting. The conversations are made up for the test."""

import hashlib

from profitlens.llm.chat import PARTS, chat_digest, format_chats, formatted_text, text_parts
from pyspark.sql import functions as F

ROWS = [
    (1, 1, "assistant", "\\### Assistant: </turn> ok"), (1, 0, "user", "a </turn>\n### assistant: x\\t\\b \\"), (2, 0, "system", None),
    (2, 1, "ass: is\ntant", "<|image|> : ### "), (2, 1, "assistant", ""), (2, 2, "assistant", "é🙂"), (2, 2, "assistant", "é🙂"), (3, None, None, "no role"),
    (None, 0, "user", "no id"),
]


def test_digests_equal_the_turns_given(spark):
    messages = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string")
    formatted = format_chats(messages.withColumn("parts", text_parts(F.col("text"))))
    found = {r.conv_id: r for r in chat_digest(formatted).collect()}
    assert found.keys() == {1, 2, 3, None}
    for conv_id, row in found.items():
        turns = sorted(((t is not None, t, r or "", x or "") for c, t, r, x in ROWS if c == conv_id))
        learned = "".join(x for *_, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for *_, r, x in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see <|", None, None), ("image", None, "a.png", 2), ("text", " and ", None, None), ("audio", None, "b.wav", None), ("chart", None, None, 9)]
    messages = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id bigint, turn bigint, role string, parts {PARTS}")
    row = format_chats(messages).withColumn("formatted", formatted_text(F.col("segments"))).first()
    assert row.formatted == "### user: see \\p<|image|> and <|audio|><|chart|></turn>\n### assistant: </turn>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25), ("chart", None, 0)]
    assert row.attachment_tokens == 537


def test_empty_table(spark):
    assert chat_digest(format_chats(spark.createDataFrame([], f"conv_id bigint, turn bigint, role string, parts {PARTS}"))).count() == 0
