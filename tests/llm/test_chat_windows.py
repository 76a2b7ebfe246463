"""Conversation windows: exact round trips, the budget, and what is repeated and learnt."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from snaptrack.llm import chat_windows

SCHEMA = "conv_id long, turn long, role string, text string, part string"

# Made-up chat turns: some hold the marks that the format itself uses.
ODD = ["</turn>", "\n</turn>\n", "<turn assistant>\nno\n</turn>\n", "\\</turn>", "\\\\<turn x>",
       "ends with \\", "\\" * 3000, "", None, " ", "$1 \\1", "<turn", "é 😀\n\n"]


def conversations() -> list[tuple]:
    rng = random.Random(4)
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(ODD)]
    rows += [(2, 0, "system", "be brief"), (2, 1, "user", "hi"), (2, 2, "assistant", "hello")]
    rows += [(3, i, ("system", "user", "assistant")[0 if i == 0 else 1 + i % 2],
              "word " * rng.choice([1, 5, 20, 90])) for i in range(70)]
    rows += [(4, None, "user", "first"), (4, 0, None, "no role"), (4, 1, "a>b\n c", "odd role"),
             (4, 2, "assistant", "twice"), (4, 2, "assistant", "twice")]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "yes")]
    rows += [(5, 0, "system", "only this"), (6, 0, "assistant", "word " * 500)]
    return rows


def expected(rows: list[tuple]) -> dict:
    turns: dict = {}
    for conv, _, role, text in rows:
        turns.setdefault(conv, []).append((role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    learnt = {c: "".join(t for r, t in own if r == "assistant") for c, own in turns.items()}
    return {c: (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(learnt[c]),
                sha(learnt[c])) for c, own in turns.items()}


@pytest.mark.parametrize("budget,history,part_turns", [(4096, 512, 1024), (200, 40, 1024),
                                                       (200, 40, 8), (64, 0, 5)])
def test_turns_and_answers_are_read_back(spark, monkeypatch, budget, history, part_turns):
    monkeypatch.setattr(chat_windows, "PART_TURNS", part_turns)
    rows = conversations()
    shuffled = random.Random(1).sample(rows, len(rows))
    turns = spark.createDataFrame([(*row, "clash") for row in shuffled], SCHEMA)
    windows = chat_windows.chat_windows(turns, budget, history)
    found = {r.conv_id: tuple(r)[1:5]
             for r in chat_windows.conversation_digests(windows).collect()}
    assert found == expected(rows)


def test_windows_keep_the_budget_and_repeat_system_turn_and_history(spark, monkeypatch):
    monkeypatch.setattr(chat_windows, "PART_TURNS", 16)
    rows = [(3, i, "system" if i == 0 else ("assistant", "user")[i % 2], f"t{i} " + "word " * (i % 9))
            for i in range(60)]
    turns = spark.createDataFrame([(*row, "") for row in rows], SCHEMA)
    windows = chat_windows.chat_windows(turns, budget=120, history=40).orderBy("part", "window")
    read = chat_windows.read_back(windows).select(
        "text", "n_tokens", "n_repeated", "turns", "learnt",
        F.regexp_extract_all("text", F.lit(r"\bt(\d+) "), 1).alias("numbers")).collect()
    seen = 0
    for place, row in enumerate(read):
        numbers = [int(n) for n in row.numbers]
        assert row.n_tokens <= 120 and numbers[0] == 0 and numbers[1:] == sorted(numbers[1:])
        repeated, new = numbers[:row.n_repeated], numbers[row.n_repeated:]
        assert new == list(range(seen, seen + len(new))) and len(row.turns) == len(new)
        if place:  # the turns right before this window, as many as fit
            before = repeated[1:]
            assert before == list(range(seen - len(before), seen))
            cost = sum(1 + n % 9 + 8 for n in before)
            assert cost <= 40 < cost + 1 + (seen - len(before) - 1) % 9 + 8 or len(before) == 0
        answers = [n for n in new if n % 2 == 0 and n]
        assert row.learnt == "".join(rows[n][3] for n in answers)
        seen += len(new)
    assert seen == 60 and len(read) > 5


def test_empty_table_and_plan(spark):
    none = spark.createDataFrame([], SCHEMA)
    windows = chat_windows.chat_windows(none)
    assert not windows.collect() and not chat_windows.conversation_digests(windows).collect()
    assert "Python" not in windows._jdf.queryExecution().executedPlan().toString()
