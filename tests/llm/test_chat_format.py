"""Formatted conversations read back exactly.  All turns are made up for the test."""

from __future__ import annotations

import random

from tillroll.llm.chat_format import CHAT, format_conversations, formatted_text, learned_text, read_turns


def test_round_trip_and_loss(spark):
    rng = random.Random(7)
    bits = [*CHAT.control, "\\", "<", "[", "|", "\n", "<\\|im_end|>", "im_end|>", "é", "ok ", "</s", ">"]
    rows, talks = [], {}
    for conv in range(150):
        roles = [rng.choice(["user", "assistant", "system", "tool", None, "a\\b<s>"]) for _ in range(rng.randrange(1, 7))]
        talk = [(r, rng.choice([None, "", "".join(rng.choice(bits) for _ in range(9))])) for r in roles]
        talks[conv] = [(r or "", t or "") for r, t in talk]
        rows += [(conv, i, r, t, "x") for i, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    for row in format_conversations(turns).select("conv_id", read_turns(formatted_text()).alias("turns"), learned_text().alias("learned")).collect():
        assert [tuple(t) for t in row.turns] == talks[row.conv_id]
        assert row.learned == "".join(t for r, t in talks[row.conv_id] if r == "assistant")


def test_order_of_roles(spark):
    cases = {"ua": True, "sua": True, "uaua": True, "u": False, "au": False, "uua": False, "sa": False, "uas": False, "usa": False}
    names = {"u": "user", "a": "assistant", "s": "system"}
    rows = [(key, i, names[c], "text") for key in cases for i, c in enumerate(key)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    assert {r.conv_id: r.valid for r in format_conversations(turns).collect()} == cases
    assert format_conversations(turns.limit(0)).count() == 0
