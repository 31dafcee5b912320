"""Conversation repair against a search over all edits."""

from __future__ import annotations

import random

from orderlake.llm import conversations
from tests.llm import brute


def test_cheapest_edits_match_a_full_search():
    dice = random.Random(2)
    for _ in range(1500):
        size = dice.choice([0, 1, 2, 3, 5, 8, 40, 90])
        roles = "".join(dice.choice("suauauax ") for _ in range(size))
        faults = "".join(dice.choice("......bdt") for _ in range(size))
        cost, letters, turns = conversations.cheapest_edits(roles, faults)
        assert (cost, letters) == brute.cheapest_repair(roles, faults)
        spoken = "".join(role[0] if role else roles[row] for row, role in turns)
        assert spoken.removeprefix("s") == "ua" * (len(spoken) // 2)


def test_audit_and_repaired_turns(spark):
    # chats made up for the test
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"), (1, 6, "user", " \n"),
            (2, None, "assistant", "Yes?"), (2, 1, "user", "No."), (3, 1, None, None), (None, 1, "user", "Why? \n"), (None, 2, "assistant", "So.")]
    chats = spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING").selectExpr("*", "1 AS id", "2 AS place")
    audit, turns = conversations.repair_conversations(chats)
    assert {row.conv_id: tuple(row)[1:] for row in audit.collect()} == {
        1: (2, 1, 1, 1, 1, 11, "KKKDD"), 2: (0, 0, 0, 0, 0, 6, "IKKI"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert sorted(map(tuple, turns.where("conv_id IS NOT NULL").collect())) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello"),
        (2, 0, "user", ""), (2, 1, "assistant", "Yes?"), (2, 2, "user", "No."), (2, 3, "assistant", "")]
    assert [tuple(row) for row in turns.where("conv_id IS NULL").orderBy("place").collect()] == [
        (None, 0, "user", "Why? \n"), (None, 1, "assistant", "So.")]
    none_audit, none_turns = conversations.repair_conversations(chats.where("false"))
    assert none_audit.count() == none_turns.count() == 0
