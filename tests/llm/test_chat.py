"""Formatted conversations read back unchanged. All turns are made up for the tests."""

from pyspark.sql import functions as F

from bargrade.llm import chat

TURNS = [(1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "a\\b \\l <\\/turn> #:\n"), (1, 2, "assistant", "é\U0001F600"),
         (2, 5, None, None), (2, 1, "odd: role </turn>", ""), (2, 1, "odd: role </turn>", ""), (None, 0, "assistant", "no id"),
         (3, 0, "assistant", "long " * 100_000), (3, None, "user", "first")]


def test_turns_and_learnt_text_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    formatted = chat.format_conversations(rows)
    read = formatted.select("conv_id", chat.read_turns(F.col("text")).alias("turns"),
                            chat.read_learnt(F.col("text"), F.col("learnt")).alias("learnt")).collect()
    assert len(read) == 4
    for r in read:
        own = sorted((t for t in TURNS if t[0] == r.conv_id),
                     key=lambda t: (t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "", t[3] or ""))
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert r.learnt == [t[3] for t in own if t[2] == "assistant"]


def test_no_turns(spark):
    rows = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.conversation_digests(rows).count() == 0
