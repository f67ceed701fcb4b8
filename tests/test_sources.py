"""De-duplication of repeated deliveries on both of its paths."""

import datetime as dt

import pytest

from loomstat.sources import wiki as W
from loomstat.sources.tables import WIKI_FILES_SCHEMA

T = dt.datetime(2026, 2, 1)
# Made-up deliveries: file 2 twice, file 4 three times, files 5 and 6 with equal text.
ROWS = [(1, "AA", "p1", "a", T), (2, "AA", "p2", "b b", T), (2, "AA", "p2", "b b", T), (3, "AB", "p3", "", T),
        (4, "AB", "p4", " \n", T), (4, "AB", "p4", " \n", T), (4, "AB", "p4", " \n", T),
        (5, "AC", "p5", "same", T), (6, "AC", "p6", "same", T)]


@pytest.mark.parametrize("partitions", [1, 32])
def test_one_row_per_file(spark, partitions):
    raw = spark.createDataFrame(ROWS, WIKI_FILES_SCHEMA).repartition(partitions)
    got = sorted(tuple(r) for r in W.distinct_files(raw).collect())
    assert got == sorted({(r[0], r[1], r[2], r[3]) for r in ROWS})


def test_ingest_reports_dropped_repeats(spark):
    raw = spark.createDataFrame(ROWS, WIKI_FILES_SCHEMA)
    docs, report = W.ingest_wiki_files(raw)
    assert docs.count() == 6
    assert report.first()["dropped_repeats"] == 3
    assert {r["file_id"]: r["n_chars"] for r in docs.collect()}[4] == 2


def test_prefix_outputs_resume(spark, tmp_path):
    from loomstat.operators import prefixes as X
    from loomstat.plans import corpus as Q
    from conftest import files_df
    docs = files_df(spark, [(1, "AA", "a", "x x y"), (2, "AB", "b", "x y"), (3, "AC", "c", "z")])
    order = X.shard_order(docs)
    result = X.cumulative_band(Q.word_counts(docs, "whole_word", ("shard",)), order, ("token",), centre=3, radius=1)
    out = str(tmp_path / "prefixes")
    assert X.write_per_prefix(result.where("last_shard = 'AB'"), order.where("shard <= 'AB'"), out) == ["AA", "AB"]
    assert X.write_per_prefix(result, order, out) == ["AC"]
    back = sorted((r["last_shard"], r["token"], r["n"]) for r in spark.read.parquet(out).collect())
    assert back == [("AB", "x", 3), ("AC", "x", 3)]
