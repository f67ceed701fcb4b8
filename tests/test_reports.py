"""Reports over counts, stored tables and the timing log, with answers worked out by hand."""

import pytest
from conftest import files_df
from pyspark.sql import functions as F

from loomstat.operators import prefixes as X
from loomstat.plans import corpus as Q
from loomstat.plans import runtimes as R
from loomstat.session import fresh_folder


def test_pair_associations(spark):
    got = {(r.w1, r.w2): r for r in Q.pair_associations(Q.whole_word_pairs(files_df(spark, [(1, "AA", "p", "a b a b a c")]))).collect()}
    assert {pair: row.n for pair, row in got.items()} == {("a", "b"): 2, ("b", "a"): 2, ("a", "c"): 1}
    assert got["a", "b"].next_share == pytest.approx(2 / 3)
    assert got["a", "b"].lift == pytest.approx(2 * 5 / (3 * 2))


def test_prefixes_are_written_one_by_one_and_resumed(spark):
    order = spark.createDataFrame([("AA", 1), ("AB", 2), ("AC", 3)], "shard string, prefix_size int")
    result = spark.createDataFrame([("AA", "x", 5), ("AC", "y", 6)], "last_shard string, token string, n long")
    out = fresh_folder(spark, "prefixes")
    assert X.write_per_prefix(result, order.where("prefix_size < 3"), out) == ["AA", "AB"]
    assert X.write_per_prefix(result, order, out) == ["AC"]
    assert spark.read.parquet(f"{out}/last_shard=AB").count() == 0
    assert {tuple(row) for row in spark.read.parquet(out).select("last_shard", "token", "n").collect()} == {("AA", "x", 5), ("AC", "y", 6)}


def test_scaling_fit(spark):
    # Made-up timings: a straight line, equal times, and a single number of shards.
    rows = [("line", 0, 12.0), ("line", 1, 14.0), ("line", 3, 18.0), ("flat", 0, 5.0), ("flat", 2, 5.0), ("point", 1, 3.0), ("point", 1, 4.0), ("line", 5, float("nan"))]
    runs = spark.createDataFrame(rows, "job string, shard_index int, wall_seconds double").select("*", F.lit("spark").alias("engine"), F.lit(0).alias("exit_code"))
    got = {row.job: row for row in R.scaling_fit(runs).collect()}
    assert (got["line"].runs, got["line"].base_seconds, got["line"].seconds_per_shard, got["line"].r2) == (3, *[pytest.approx(x) for x in (10.0, 2.0, 1.0)])
    assert (got["flat"].base_seconds, got["flat"].seconds_per_shard, got["flat"].r2) == (pytest.approx(5.0), pytest.approx(0.0), None)
    assert (got["point"].runs, got["point"].base_seconds, got["point"].r2) == (2, None, None)


def shuffles(df):
    """How often the plan of ``df``, not run yet, moves rows by their keys."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_joined_pairs_need_one_shuffle(spark):
    counts = Q.joined_raw_pairs(files_df(spark, [(1, "AA", "p", "a:b c a b:c")]))
    assert shuffles(counts) == 1
    assert {tuple(row) for row in counts.collect()} == {("a:b:c", 2), ("c:a", 1)}


def test_word_associations_cut_the_texts_into_words_once(spark, data_root):
    plan = Q.word_associations(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "pair-counts" in plan and "regexp_extract_all" not in plan
