"""As-of joins, overlaps and top lists of prefixes against plain loops over small rows."""

import random
from collections import Counter

import pytest

from loomstat.operators.ordered import overlapping_pairs, running_totals, state_as_of
from loomstat.operators.prefixes import cumulative_top, shard_order


def test_state_as_of_equals_a_scan_of_all_events(spark):
    draw = random.Random(2)
    events = [(draw.choice("aaab"), draw.randint(5, 30), key, key % 7) for key in range(150)]
    questions = [(group, time, f"{group}{time}") for group in "abc" for time in (0, 4, 5, 17, 17, 30, 99)]
    got = state_as_of(
        spark.createDataFrame(events, "g string, t int, key long, size int"), spark.createDataFrame(questions, "g string, t int, name string"), "g", "t", "key", ("size",)
    )
    want = []
    for group, time, name in questions:
        before = [(t, key, size) for g, t, key, size in events if g == group and t <= time]
        want.append((group, time, name, sum(size for *_, size in before), max(before)[:2] if before else None))
    assert sorted(((*row[:4], row.last and tuple(row.last)) for row in got.collect()), key=str) == sorted(want, key=str)


def test_running_totals_of_null_groups_and_values(spark):
    rows = spark.createDataFrame([(None, 1, 2), (None, 2, None), ("a", 1, None), ("a", 2, 3)], "g string, t int, n int")
    assert sorted(tuple(row) for row in running_totals(rows, "g", ("t",), ("n",)).select("t", "running_n").collect()) == [(1, 0), (1, 2), (2, 2), (2, 3)]


@pytest.mark.parametrize("cell", [1, 10, 1000])
def test_overlaps_equal_all_pairs_at_any_cell_width(spark, cell):
    draw = random.Random(3)
    spans = [(key, start := draw.randint(0, 200), start + draw.randint(0, 12)) for key in range(120)] + [(500, 0, 300), (501, 40, 40), (502, 7, 9), (503, 7, 9)]
    want = sorted((a, b, min(e, f) - max(s, t)) for a, s, e in spans for b, t, f in spans if a < b and min(e, f) > max(s, t))
    got = overlapping_pairs(spark.createDataFrame(spans, "id int, s long, e long"), "id", "s", "e", cell)
    assert sorted(map(tuple, got.collect())) == want


def test_top_lists_equal_a_recount_of_each_prefix(spark):
    draw = random.Random(4)
    counts = [(f"S{shard:02}", f"w{word}", draw.randint(1, 40 if word > 5 else 400)) for shard in range(9) for word in range(60) if draw.random() < 0.5]
    counts = [row for row in counts if row[0] not in ("S03", "S07")]  # shards without a word
    order = shard_order(spark.createDataFrame([(f"S{shard:02}",) for shard in range(9)], "shard string"))
    want = []
    for shard in range(9):
        total = Counter()
        for name, word, n in counts:
            total[word] += n * (name <= f"S{shard:02}")
        ranked = sorted((-n, word) for word, n in total.items() if n)[:7]
        want += [(f"S{shard:02}", rank, word, -n) for rank, (n, word) in enumerate(ranked, 1)]
    got = cumulative_top(spark.createDataFrame(counts, "shard string, token string, n long"), order, ("token",), k=7)
    assert sorted(map(tuple, got.collect())) == want
