"""Ranked search against plain whole-number scores."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from loomstat.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text or "")))


def plain_search(items: list[tuple], texts: list[tuple], k: int) -> list[tuple]:
    counts = [(i, plain_terms(text)) for i, text in texts]
    documents, total = sum(bool(found) for _, found in counts), sum(found.total() for _, found in counts)
    ranked = []
    for item, text in items:
        weights = {term: floor(1000 * log((2 * documents + 2) / (2 * sum(term in found for _, found in counts) + 1))) for term in plain_terms(text)}
        scores = []
        for i, found in counts:
            length = 50 + 50 * found.total() * documents // max(total, 1)
            score = sum(weight * (10**9 * found[term] // (1000 * found[term] + 20 * length)) for term, weight in weights.items() if found[term])
            scores += [(-score, i)] if score and i is not None else []
        ranked += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return ranked


@pytest.mark.parametrize("held, step", [(200_000, 10**6), (20, 10**6), (200_000, 2**51)])
def test_search_equals_plain_scores_however_it_is_cut(spark, monkeypatch, held, step):
    monkeypatch.setattr(lexical_search, "TERMS_HELD", held)
    monkeypatch.setattr(lexical_search, "MOST_IMPACT", step)  # a larger bound makes smaller products
    draw = random.Random(5)
    words = "the THE river É é stone 1885 bread_window co-op naïve".split()
    texts = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(120)]
    texts += [(200 + i, "river river stone") for i in range(20)] + [(300, None), (301, ""), (302, "..."), (303, "river " * 5000), (None, "stone river")]
    items = [(1, "River, stone & bread"), (2, "unknown"), (3, None), (4, "É river river"), (4, "1885"), (None, "the")]
    frame = spark.createDataFrame([(i, text, 1, "x") for i, text in texts], "doc_id int, text string, n int, item string").repartition(4)
    got = lexical_search.search(spark.createDataFrame(items, "item_id long, text string"), frame, k=15)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_search(items, texts, 15), key=str)


def test_empty_tables_give_no_rows(spark):
    items, none = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.search(items, none).count() == 0
    assert lexical_search.search(items.limit(0), none).count() == 0
