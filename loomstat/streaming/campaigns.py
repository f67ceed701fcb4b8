"""Timing campaigns that stopped before their last shard prefix, found while the timing log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.session import fresh_folder
from loomstat.streaming.corpus import latest_snapshot, run_log_stream, start_snapshots

LAST_SHARD_INDEX = 10
STALL_MINUTES = 30
RUN = ("run_id", "job", "engine", "shard_index")
RUNS = "campaign_id bigint, started_at timestamp, run_id bigint, job string, engine string, shard_index int, successful boolean"


def campaign_runs(lines: DataFrame) -> DataFrame:
    """Every run once, however often and late its lines arrive, and whether it was ``successful``.

    Without a watermark no line is too late. Lines without a campaign or a start are left out.
    """
    successful = (F.col("exit_code") == 0) & F.col("wall_seconds").isNotNull() & ~F.isnan("wall_seconds")
    known = lines.where("campaign_id is not null and started_at is not null")
    return known.groupBy("campaign_id", "started_at", *RUN).agg(F.max(F.coalesce(successful, F.lit(False))).alias("successful"))


def stalls(runs: DataFrame, stall_minutes: int = STALL_MINUTES) -> DataFrame:
    """The starts that no other of an incomplete campaign follows within ``stall_minutes``.

    Of runs that started at the same time, the one with the largest id is named.
    """
    complete = F.coalesce(F.col("successful") & (F.col("shard_index") == LAST_SHARD_INDEX), F.lit(False))
    starts = runs.groupBy("campaign_id", "started_at").agg(F.max(F.struct(*RUN)).alias("run"), F.max(complete).alias("complete"))
    order = Window.partitionBy("campaign_id").orderBy("started_at")
    placed = starts.select("*", F.lead("started_at").over(order).alias("next"), F.max("complete").over(order).alias("completed"))
    silent = F.col("next").isNull() | (F.col("next") > F.col("started_at") + F.make_dt_interval(mins=F.lit(stall_minutes)))
    return placed.where(silent & ~F.col("completed")).select("campaign_id", F.col("started_at").alias("stalled_after"), "run.*")


def follow_campaigns(spark: SparkSession, path: str, out: str, checkpoint: str, files_at_once: int | None = None) -> DataFrame:
    """Bring the runs in ``out`` up to date with the log files under ``path``; returns all stalls, each once.

    A run that was stopped goes on from its checkpoint, and neither loses nor repeats a stall.
    """
    start_snapshots(campaign_runs(run_log_stream(spark, path, files_at_once)), out, checkpoint).awaitTermination()
    return stalls(latest_snapshot(spark, out, "counts", RUNS))


def stalled_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Every stall of every timing campaign, from the timing log read as a stream."""
    path = f"{folder.rstrip('/')}/{{job_runs}}.parquet"  # a pattern may match a file, while a plain path has to be a folder
    return follow_campaigns(spark, path, fresh_folder(spark, "campaigns"), fresh_folder(spark, "campaigns-progress"))
