"""Timing-log jobs: scaling tables, pair/word ratios, outliers, resume points, throughput.

The log holds one line per timed run; a run's line may be written twice (identically) and
may land days late, so every job first keeps one row per ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators.ordered import overlapping_pairs, state_as_of
from loomstat.sources.tables import read_table
from loomstat.sources.wiki import corpus_files, read_wiki_files, utf8_bytes

PREFIXES = 11
OUTLIER_FACTOR = 1.5


def distinct_runs(log: DataFrame) -> DataFrame:
    """One row per run_id (repeated log lines are identical)."""
    return log.dropDuplicates(["run_id"])


def is_success() -> Column:
    """Exit code 0 with a recorded wall time."""
    return (F.col("exit_code") == 0) & F.col("wall_seconds").isNotNull()


def successful_runs(log: DataFrame) -> DataFrame:
    return distinct_runs(log).where(is_success())


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_runs")


def scaling_table(runs: DataFrame) -> DataFrame:
    ok = runs.where(is_success())
    return ok.groupBy("job", "engine", "shard_index").agg(
        (F.first("shard_index") + 1).cast("int").alias("shards"),
        F.count(F.lit(1)).alias("runs"),
        F.min("wall_seconds").alias("min_seconds"),
        F.avg("wall_seconds").alias("mean_seconds"),
        F.max("wall_seconds").alias("max_seconds"),
    )


def runtime_scaling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Min, mean and max wall time of successful runs per job, engine and shard prefix."""
    return scaling_table(distinct_runs(run_log(spark, folder)))


def scaling_fit(runs: DataFrame) -> DataFrame:
    """The least-squares line of wall time over the number of shards, per job and engine.

    Without two different numbers of shards there is no line; without two different times
    there is nothing for it to explain, and ``r2`` is null.
    """
    ok = runs.where(is_success() & ~F.isnan("wall_seconds")).withColumn("shards", F.col("shard_index") + 1)
    seconds, shards = F.col("wall_seconds"), F.col("shards")
    varied = F.min(shards) < F.max(shards)
    return ok.groupBy("job", "engine").agg(
        F.count(F.lit(1)).alias("runs"),
        F.when(varied, F.regr_intercept(seconds, shards)).alias("base_seconds"),
        F.when(varied, F.regr_slope(seconds, shards)).alias("seconds_per_shard"),
        F.when(varied & (F.min(seconds) < F.max(seconds)), F.regr_r2(seconds, shards)).alias("r2"),
    )


def engine_scaling_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed cost and cost per added shard of each job on each engine, to predict run times."""
    return scaling_fit(distinct_runs(run_log(spark, folder)))


def runtime_ratio(runs: DataFrame, numerator: str = "pairs_near_1000", denominator: str = "words_near_1000") -> DataFrame:
    ok = runs.where(is_success() & F.col("job").isin(numerator, denominator))
    means = ok.groupBy("engine", "shard_index").agg(
        F.avg(F.when(F.col("job") == numerator, F.col("wall_seconds"))).alias("pairs_mean"),
        F.avg(F.when(F.col("job") == denominator, F.col("wall_seconds"))).alias("words_mean"),
    )
    return means.withColumn("ratio", F.try_divide(F.col("pairs_mean"), F.col("words_mean")))


def pair_word_runtime_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pair-counting time over mean word-counting time per engine and shard prefix."""
    return runtime_ratio(distinct_runs(run_log(spark, folder)))


def outliers(runs: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Successful runs slower than ``factor`` times the average of the campaign's successful
    runs at the neighbouring shard indices (each index's runs averaged first)."""
    ok = runs.where(is_success())
    per_index = ok.groupBy("campaign_id", "shard_index").agg(F.avg("wall_seconds").alias("_mean"))
    before = per_index.select("campaign_id", (F.col("shard_index") + 1).alias("shard_index"), F.col("_mean").alias("_before"))
    after = per_index.select("campaign_id", (F.col("shard_index") - 1).alias("shard_index"), F.col("_mean").alias("_after"))
    flanked = ok.join(before, ["campaign_id", "shard_index"]).join(after, ["campaign_id", "shard_index"])
    neighbour_mean = (F.col("_before") + F.col("_after")) / 2
    return flanked.where(F.col("wall_seconds") > F.lit(factor) * neighbour_mean).select(
        "run_id", "campaign_id", "job", "engine", "shard_index", "wall_seconds", neighbour_mean.alias("neighbour_mean")
    )


def runtime_outliers(spark: SparkSession, folder: str, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Timed runs far slower than their campaign's runs just before and after them."""
    return outliers(distinct_runs(run_log(spark, folder)), factor)


def resume_points(runs: DataFrame, prefixes: int = PREFIXES) -> DataFrame:
    """Per campaign, the next shard index after its last successful run, when not complete."""
    per_campaign = runs.groupBy("campaign_id").agg(
        F.min("job").alias("job"),
        F.min("engine").alias("engine"),
        F.max(F.when(is_success(), F.col("shard_index"))).alias("_last"),
    )
    nxt = F.coalesce(F.col("_last") + 1, F.lit(0)).cast("int")
    return per_campaign.select("campaign_id", "job", "engine", nxt.alias("next_shard_index")).where(
        F.col("next_shard_index") <= prefixes - 1
    )


def pending_benchmark_points(spark: SparkSession, folder: str, prefixes: int = PREFIXES) -> DataFrame:
    """Where each stopped timing campaign must resume."""
    return resume_points(distinct_runs(run_log(spark, folder)), prefixes)


def shard_bytes(files: DataFrame) -> DataFrame:
    """UTF-8 bytes of the distinct files of each shard."""
    return files.groupBy("shard").agg(F.sum(utf8_bytes("text")).alias("bytes"))


def throughput(runs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Input megabytes per second of each successful run, from the shards in its folders.

    ``sizes`` has one row per shard folder; it is joined on the run's shard names.
    """
    ok = runs.where(is_success())
    read = ok.select("run_id", F.explode(F.array_distinct(F.split("folders", "-"))).alias("shard"))
    per_run = read.join(sizes, "shard", "left").groupBy("run_id").agg(
        F.sum(F.coalesce(F.col("bytes"), F.lit(0))).cast("bigint").alias("input_bytes")
    )
    out = ok.join(per_run, "run_id", "left").withColumn("input_bytes", F.coalesce("input_bytes", F.lit(0)).cast("bigint"))
    return out.select(
        "run_id",
        "job",
        "engine",
        "shard_index",
        "input_bytes",
        "wall_seconds",
        F.try_divide(F.col("input_bytes") / F.lit(1_000_000.0), F.col("wall_seconds")).alias("mb_per_second"),
    )


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Join the run log with shard sizes from the corpus: MB/s of each successful run."""
    sizes = shard_bytes(corpus_files(spark, folder, ("file_id", "shard", "text")))
    return throughput(distinct_runs(run_log(spark, folder)), sizes)


def timed_spans(runs: DataFrame) -> DataFrame:
    """Successful runs with ``start`` and ``end`` in whole microseconds."""
    ok = runs.where(is_success() & ~F.isnan("wall_seconds") & (F.col("wall_seconds") > 0) & (F.col("wall_seconds") < float("inf")))
    start = F.unix_micros("started_at")
    return ok.withColumn("start", start).withColumn("end", start + F.round(F.col("wall_seconds") * 1_000_000).cast("bigint"))


def concurrent_pairs(spans: DataFrame) -> DataFrame:
    """``(run_a, run_b, overlap_seconds)`` of the runs that share time; time cells are as wide as the
    average run is long, so a run lies in two cells on average."""
    width = spans.select(F.greatest(F.avg(F.col("end") - F.col("start")).cast("bigint"), F.lit(1))).first()[0] or 1
    pairs = overlapping_pairs(spans, "run_id", "start", "end", width)
    return pairs.select(F.col("a").alias("run_a"), F.col("b").alias("run_b"), (F.col("shared") / 1_000_000).alias("overlap_seconds"))


def concurrent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Which successful runs ran at the same time, and for how long."""
    return concurrent_pairs(timed_spans(distinct_runs(run_log(spark, folder))))


def landed_files(files: DataFrame) -> DataFrame:
    """``(file_id, shard, landed_at, files, bytes)`` of every file, without moving any text."""
    sized = files.select("file_id", "shard", "landed_at", utf8_bytes("text").alias("bytes")).dropDuplicates(["file_id"])
    return sized.withColumn("files", F.lit(1).cast("bigint"))


def shards_read(runs: DataFrame) -> DataFrame:
    """``(run_id, shard, landed_at)``: each shard that a run reads, once, and when the run started."""
    return runs.select("run_id", F.explode(F.array_distinct(F.split("folders", "-"))).alias("shard"), F.col("started_at").alias("landed_at"))


def shard_states(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """The state of each shard that a run reads at the moment when the run started."""
    states = state_as_of(landed, shards_read(runs), "shard", "landed_at", "file_id", ("files", "bytes"))
    return states.select(
        "run_id", "shard", F.col("files").cast("bigint"), F.col("bytes").cast("bigint"), F.col("last.key").alias("last_file_id"), F.col("last.time").alias("last_landed_at")
    )


def corpus_at_run_start(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes of each shard that had landed when each run started, and the last file of them."""
    return shard_states(distinct_runs(run_log(spark, folder)), landed_files(read_wiki_files(spark, folder)))


def explain_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful run beside what is normal for it, what else ran meanwhile, and how many of its
    files had not landed yet."""
    spans = timed_spans(distinct_runs(run_log(spark, folder))).checkpoint()
    expected = spans.groupBy("job", "engine", "shard_index").agg(F.median("wall_seconds").alias("expected_seconds"))
    pairs = concurrent_pairs(spans)
    sides = pairs.select(F.explode(F.array("run_a", "run_b")).alias("run_id"), "overlap_seconds")
    busy = sides.groupBy("run_id").agg(F.count(F.lit(1)).alias("other_runs"), F.sum("overlap_seconds").alias("busy_seconds"))
    landed = landed_files(read_wiki_files(spark, folder)).checkpoint()
    totals = landed.groupBy("shard").agg(F.count(F.lit(1)).alias("all_files"))
    missing = shard_states(spans, landed).join(totals, "shard").groupBy("run_id").agg(F.sum(F.col("all_files") - F.col("files")).alias("missing_files"))
    joined = spans.join(expected, ["job", "engine", "shard_index"]).join(busy, "run_id", "left").join(missing, "run_id", "left")
    return joined.select(
        "run_id", "job", "engine", "shard_index", "wall_seconds", "expected_seconds",
        (F.col("wall_seconds") / F.col("expected_seconds")).alias("slowdown"),
        F.coalesce("other_runs", F.lit(0)).cast("bigint").alias("other_runs"),
        F.coalesce("busy_seconds", F.lit(0.0)).alias("busy_seconds"),
        F.coalesce("missing_files", F.lit(0)).cast("bigint").alias("missing_files"),
    )
