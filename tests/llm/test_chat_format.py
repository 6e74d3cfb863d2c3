"""Chat formatting: exact round trips, the order of turns, and ambiguous templates."""

from __future__ import annotations

import hashlib
import random

import pytest

from crashlens.llm import chat_format
from crashlens.llm.chat_format import INSTRUCTION_CHAT, Role, Template, Writer

MARKS = ["[INST]", "[/INST]", "<s>", "</s>", "[SYSTEM]", "[ROLE]", "[/ROLE]", "[/TURN]"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_with_marks_come_back():
    writer, draw = Writer(INSTRUCTION_CHAT), random.Random(1)
    for _ in range(3000):
        # Made-up texts from marks, parts of marks and backslashes.
        text = "".join(draw.choice([*MARKS, "\\", "<", "[", "s>", "/s>", "INST]", "<\\s>", "[\\\\/INST]", "ö"]) for _ in range(draw.randint(0, 7)))
        hidden = writer.hide(text)
        assert writer.show(hidden) == text
        assert not any(m in hidden for m in MARKS)


def test_round_trip(spark):
    # Made-up chats: one in order, one with marks inside texts, one with turns out of order, odd roles and a repeated row.
    rows = [
        (1, 2, "assistant", "fine"), (1, 0, "system", "be kind"), (1, 1, "user", None),
        (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
        (3, 0, "assistant", "a"), (3, 1, "[/ROLE]", "b" * 3_000_000), (3, 2, None, "c"), (3, 3, "assistant", "d"), (3, 3, "assistant", "d"),
        (None, None, "user", "x"), (4, 0, "user", ""),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, in_loss string")
    got = {r.conv_id: r for r in chat_format.formatted_digests(table).collect()}
    assert len(got) == 5
    for conv_id, row in got.items():
        turns = [(r or "", t or "") for c, _, r, t in sorted(rows, key=lambda r: (r[1] or 0, r[2] or "")) if c == conv_id]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
        assert row.in_order == (conv_id != 3)
    text = "".join(r.text for r in chat_format.format_conversations(table.where("conv_id = 2")).collect())
    assert text == "[INST]<\\/s>[\\INST] ok [\\/INST][/INST]<s><\\/s>[\\INST] ok [\\/INST]</s>"
    assert got[2].formatted_chars == len(text)
    assert chat_format.formatted_digests(table.where("conv_id = 9")).count() == 0


def test_ambiguous_templates_fail():
    for user in (Role("", "</u>", False, ()), Role("<u>", "<u>", False, ()), Role("<u>", "<u>!", False, ()), Role("<<u", "</u>", False, ()), Role("<\\u", "</u>", False, ())):
        with pytest.raises(ValueError):
            Writer(Template({"user": user}, ("user",), ("<r>", "</r>", "</t>")))


def test_broken_output_fails():
    writer = Writer(INSTRUCTION_CHAT)
    with pytest.raises(ValueError):
        writer.read("[INST]", "a", "</s>")
    with pytest.raises(ValueError):
        writer.read("hello", "a", "</s>")
