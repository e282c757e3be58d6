"""Conversations rebuilt from made-up event logs and read back from their rendering."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.llm.chat import (final_messages, learned_text, read_turns, rendered_conversations)

EVENTS = "conv_id bigint, turn bigint, message int, seq int, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    log = [(1, 0, 0, 2, "delta", "user", "lo"), (1, 0, 0, 1, "delta", "user", "Hel"),
           (1, 0, 0, 1, "delta", "user", "Hel"),  # delivered twice
           (1, 1, 0, 0, "delta", "assistant", "bad"), (1, 1, 0, 1, "regenerate", "assistant", None),
           (1, 1, 0, 2, "delta", "assistant", "go"), (1, 1, 0, 3, "delta", "assistant", "od"),
           (1, 2, 0, 0, "delta", "user", "x"), (1, 2, 0, 1, "edit", "user", "y"),
           (1, 2, 0, 2, "delta", "user", "z"), (1, 3, 0, 0, "edit", None, None),
           (2, None, 0, 0, "regenerate", "assistant", None)]
    rows = final_messages(spark.createDataFrame(log, EVENTS)).collect()
    assert {(r.conv_id, r.turn): (r.role, r.text) for r in rows} == {
        (1, 0): ("user", "Hello"), (1, 1): ("assistant", "good"), (1, 2): ("user", "yz"),
        (1, 3): (None, ""), (2, None): ("assistant", "")}


def test_rendering_reads_back_exactly(spark):
    texts = ["<|end|>", "<\\|end|>", "<\\\\|", "<", "|", "<|turn|>assistant<|says|>x<|end|>", "\\", "",
             None, "é\n\n<", "$1 \\1", "<<|", "a<|says|>"]
    rows = [(1, i, 0, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows += [(2, 5, 0, "a<|says|>b", "t"), (2, 5, 0, "a<|says|>b", "t"), (2, None, 0, None, "first")]
    messages = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, message int, role string, text string")
    out = rendered_conversations(messages)
    found = {r.conv_id: r for r in out.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [t.text for t in found[1].turns] == [t or "" for t in texts]
    assert found[1].learned == "".join(t or "" for t in texts[1::2])
    assert [tuple(t) for t in found[2].turns] == [("", "first"), ("a<|says|>b", "t"), ("a<|says|>b", "t")]
    assert rendered_conversations(messages.limit(0)).count() == 0
