"""Formatted conversations read back exactly; marks and control strings never mix."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from drawstats.llm.chat import conversation_digests, escape, format_conversations, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, turns string"
# Made-up turns, some with control strings of this and other templates.
TURNS = [(1, 0, "system", "Be brief."), (1, 2, "assistant", "Hi."), (1, 1, "user", "Hello <|end|> </s>"),
         (1, 3, "assistant", "[INST] more <\\|x|> <<SYS>>"), (1, None, "user", "late"), (2, 0, None, None), (2, 1, "assistant", ""),
         (2, 1, "assistant", ""), (3, 5, "a<|text|>b", "<|turn|>"), (4, 0, "assistant", "x" * 50_000), (4, 1, "user", "é\n\\<|")]


def by_conversation():
    rows = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0], t[1] is None, t[1] or 0, t[2] or "", t[3] or "")):
        rows.setdefault(conv, []).append((role or "", text or ""))
    return rows


def test_round_trip(spark, table):
    formatted = format_conversations(table([(*t, "x") for t in TURNS], SCHEMA)).cache()
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]]
            for r in formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == by_conversation()
    for row in formatted.collect():
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]
    digests = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    for conv, turns in by_conversation().items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(digests[conv])[:5] == (conv, len(turns), sha(said), len(learnt), sha(learnt))


def test_adjacent_turns_of_one_role_share_a_block(spark, table):
    rows = [(1, 0, "user", "a", ""), (1, 1, "assistant", "b", ""), (1, 2, "assistant", "c", "")]
    (row,) = format_conversations(table(rows, SCHEMA)).collect()
    assert row["formatted"] == "<|turn|>user<|text|>a<|end|><|turn|>assistant<|text|>b<|next|>c<|end|>"
    assert format_conversations(table([], SCHEMA)).collect() == []


def test_escaping_is_reversible(spark, table):
    texts = ["", "<|", "<\\|", "<\\\\|a", "[INST]", "[/INST]", "[\\INST]", "</s>", "<s>", "<<SYS>>", "<b>", "a < b", "\\", "<<|"]
    rows = table([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("safe")).select(
        "*", unescape(F.col("safe")).alias("back")).collect()
    for row in rows:
        assert row["back"] == row["text"]
        assert not any(mark in row["safe"] for mark in ("<|", "[INST]", "[/INST]", "</s>", "<s>", "<<SYS>"))
