"""Sketch-based jobs stay within their stated error against exact counts."""

import os

from conftest import files_df
from pyspark.sql import functions as F

from loomstat.functions.text import letter_run_tokens
from loomstat.operators import counts as C
from loomstat.operators import sketches as K
from loomstat.plans import corpus as Q


def test_distinct_estimates_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r["shard"]: r["distinct_words"] for r in Q.shard_corpus_profile(spark, folder).collect()}
    approx = {r["shard"]: r["approx_distinct"] for r in Q.approx_distinct_words_by_shard(spark, folder).collect()}
    assert set(approx) == {s for s, n in exact.items() if n > 0}
    for shard, estimate in approx.items():
        truth = exact[shard]
        if truth <= 100:
            assert estimate == truth
        else:
            assert abs(estimate - truth) <= 0.05 * truth


def test_small_shards_are_exact(spark):
    docs = files_df(spark, [(i, f"S{i % 3}", f"p{i}", " ".join(f"w{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(i * 7))) for i in range(1, 10)])
    tokens = C.explode_tokens(docs, letter_run_tokens("text"), ("shard",))
    exact = {r["shard"]: r["n"] for r in tokens.groupBy("shard").agg(F.count_distinct("token").alias("n")).collect()}
    approx = {r["shard"]: r["approx_distinct"] for r in K.approx_distinct(tokens, "shard").collect()}
    assert approx == exact


def test_heavy_hitters_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    files = Q.corpus_files(spark, folder, ("file_id", "text"))
    counts = {r["token"]: r["n"] for r in Q.word_counts(files, "letter_run").collect()}
    total = sum(counts.values())
    approx = {r["token"]: r["approx_n"] for r in Q.approx_top_words(spark, folder).collect()}
    assert len(approx) == 100
    assert all(abs(n - counts[t]) <= 0.001 * total for t, n in approx.items())
    hundredth = sorted(counts.values(), reverse=True)[99]
    assert all(t in approx for t, n in counts.items() if n > hundredth + 0.002 * total)
