"""Repair of conversations against a search through all edits."""

import random
import re

from pyspark.sql import functions as F

from loomstat.llm.conversation_repair import Turn, cheapest_edits, repair_conversations


def all_ways(turns: list[Turn], most_inserted: int = 3) -> tuple[int, str]:
    """The least (cost, audit) over every way to edit a short conversation."""
    ways = [(0, "", "", 0)]
    found = []
    for turn in [*turns, None]:
        for _ in range(most_inserted):
            ways += [(cost + 5, audit + "I", roles + role, n + 1) for cost, audit, roles, n in ways if n < most_inserted for role in "ua"]
            ways = list(dict.fromkeys(ways))
        if not turn:
            found = [(cost, audit) for cost, audit, roles, _ in ways if re.fullmatch("(s?(ua)+)?", roles)]
            break
        more = 5 if turn.fault == "truncated" else 0
        after = [(cost + 2, audit + "D", roles, n) for cost, audit, roles, n in ways]
        if turn.fault not in ("blank", "duplicate"):
            after += [(cost + more, audit + "K", roles + (turn.role[:1] or "?"), n) for cost, audit, roles, n in ways]
            after += [(cost + 1 + more, audit + "R", roles + role, n) for cost, audit, roles, n in ways for role in "ua"]
        ways = [way for way in after if re.match("s?(ua)*u?$", way[2])]
    return min(found)


def test_search_equals_all_ways():
    draw = random.Random(11)
    for _ in range(150):
        roles = ["system", "user", "assistant", "user", "assistant", ""]
        turns = [Turn(draw.choice(roles), "x", draw.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(draw.randint(0, 4))]
        assert cheapest_edits(turns) == all_ways(turns)


def test_very_long_conversations_are_searched_in_proportion():
    cost, audit = cheapest_edits([Turn("user", "x", "")] * 20_001)
    assert (cost, len(audit)) == (10_002, 20_001)


def test_faults_edits_and_repaired_turns(spark):
    # Made-up chat turns with damage of every kind.
    rows = [
        (1, None, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "Cut of"),
        (2, 0, "user", " \n"), (2, 1, None, None), (3, 0, "user", "Anyone?"), (4, 0, "user", "Gone."), (None, 0, "user", "Lost."), (None, 1, "user", "Found."),
    ]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, audit string").repartition(3)
    got = {row.conv_id: row for row in repair_conversations(frame, F.col("text") != "Gone.").collect()}
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 4, "KKKDD")
    assert [tuple(turn) for turn in got[1].turns] == [("system", "Be brief."), ("user", "Hello."), ("assistant", "Hi!")]
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 2, "D", [])  # a null text does not meet the condition
    assert (got[3].cost, got[3].audit, got[3].turns) == (2, "D", [])
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert (got[None].audit, [turn.role for turn in got[None].turns]) == ("KR", ["user", "assistant"])
    assert repair_conversations(frame.limit(0)).count() == 0
