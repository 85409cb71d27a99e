"""Conversations read back from their training text; the texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from riskloom.llm import chat_format
from riskloom.llm.chat_format import digest_conversations, format_conversations, parse, render

ODD = [r"\### Assistant: </turn> ok", "</turn>", "\\", "\\\\", "a\\</turn>", "### User: ", "### ", "### X", "</tu", "\n",
       "### ### User: </turn></turn>\n", "", "é\\\\\\### %41: \\", "### User:", "\\### User: \\\\", "text </turn>\n### User: hi</turn>\n"]


@pytest.mark.parametrize("role", ["user", "assistant", "User", "", "tool call", "a:b\n", "Élan", "%41", "### User", "1"])
def test_turns_read_back(role):
    for text in ODD:
        turn = render(role, text)
        assert [(t.role, t.text) for t in parse(turn + turn)] == [(role, text)] * 2


def test_random_marks_read_back():
    rng = random.Random(3)
    pieces = ["\\", "</turn>", "### User: ", "### ", "User", ": ", "\n", "x", "</turn", ">", "#"]
    for _ in range(3000):
        turns = [("user", "".join(rng.choices(pieces, k=rng.randint(0, 9)))) for _ in range(3)]
        assert [(t.role, t.text) for t in parse("".join(render(*t) for t in turns))] == turns


def test_only_conflicting_text_is_escaped():
    assert render("user", r"a \ b ### c") == "### User: a \\ b ### c</turn>\n"
    assert render("user", r"a </turn> b") == "### User: a \\</turn> b</turn>\n"


def test_long_runs_of_backslashes_take_linear_time():
    text = "\\" * 300_000 + "x" + "### " * 100_000
    assert [t.text for t in parse(render("user", text))] == [text]


@pytest.mark.parametrize("text", ["hello", "### User: a", "### User: a</turn>", "### User: a ### User: b</turn>\n", "### User: a\\</turn>\n"])
def test_other_text_is_refused(text):
    with pytest.raises(ValueError):
        list(parse(text))


@pytest.mark.parametrize("part_chars", [1 << 22, 40])
def test_digests_of_odd_tables(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat_format, "PART_CHARS", part_chars)
    rows = [(1, t, "assistant" if t % 2 else "user", text, "x") for t, text in enumerate(ODD)]
    rows += [(2, 0, "user", None, "x"), (2, 1, None, "b", "x"), (None, 0, "user", "no id", "x"), (3, 5, "assistant", "same", "x"),
             (3, 5, "assistant", "same", "x"), (3, None, "user", "last", "x"), (3, -1, "system", "first", "x")]
    turns = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "conv_id long, turn int, role string, text string, part string")
    formatted = format_conversations(turns.repartition(4))
    assert formatted.columns == ["conv_id", "part", "text", "loss_spans"]
    found = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    expected = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, r[1] is None, r[1] or 0)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert set(found) == set(expected)
    for conv, source in expected.items():
        loss = "".join(text for role, text in source if role == "assistant")
        row = found[conv]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in source).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(source), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars == sum(len(render(*turn)) for turn in source)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert digest_conversations(format_conversations(turns)).collect() == []
