"""Random-walk scores against dense linear algebra."""

import random

import numpy as np
import pytest

from loomstat.operators.centrality import walker_shares


def test_scores_equal_the_solved_equations(spark):
    draw = random.Random(3)
    # many words lead to "hub"; "end" leads nowhere, and "self" to itself alone
    links = {(f"w{draw.randrange(30)}", f"w{draw.randrange(30)}"): draw.randint(1, 9) for _ in range(90)}
    links |= {(f"w{i}", "hub"): 5 for i in range(30)} | {("hub", "end"): 1, ("hub", "w3"): 2, ("self", "self"): 4, ("w1", "self"): 1}
    names = sorted({name for pair in links for name in pair})
    n = len(names)
    moves = np.zeros((n, n))
    for (a, b), count in links.items():
        moves[names.index(b), names.index(a)] = count
    totals = moves.sum(axis=0)
    moves = np.where(totals > 0, moves / np.where(totals > 0, totals, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    rows = {row.token: row for row in walker_shares(spark.createDataFrame([(*pair, count) for pair, count in links.items()], "w1 string, w2 string, n long")).collect()}
    assert sorted(rows) == names and sum(row.score for row in rows.values()) == pytest.approx(1)
    for name, score in zip(names, exact):
        assert rows[name].score == pytest.approx(score, rel=1e-3)
        assert rows[name].words_before == sum(b == name for _, b in links) and rows[name].words_after == sum(a == name for a, _ in links)


def test_no_links(spark):
    assert walker_shares(spark.createDataFrame([], "w1 string, w2 string, n long")).collect() == []
