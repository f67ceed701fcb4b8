"""Incremental word counts: fold newly landed files into a stored count table.

The store lives in one folder (by default a fresh folder below the shared root):

* ``counts/batch=<n>``     the full count table after that batch,
* ``processed/batch=<n>``  the file_ids counted in it,
* ``done/batch=<n>``       a marker row written last, after both of the above.

A batch holds the files of one landing day that no finished batch has counted, so it does not
matter in which order days arrive, or whether more files of a day follow later. On a restart an
interrupted batch is done again and overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import letter_run_tokens
from loomstat.operators.counts import count_tokens
from loomstat.session import fresh_folder
from loomstat.sources.tables import read_if_there
from loomstat.sources.wiki import read_wiki_files


def landing_days(files: DataFrame) -> list[str]:
    """The calendar days (UTC) on which files landed, in order; one value per day."""
    days = files.select(F.to_date("landed_at").cast("string").alias("day")).distinct().orderBy("day")
    return [r["day"] for r in days.collect()]


def last_batch(spark: SparkSession, store: str) -> int:
    """The number of the last finished batch; 0 before the first."""
    done = read_if_there(spark, f"{store}/done")
    return 0 if done is None else done.agg(F.max(F.col("batch").cast("int"))).first()[0]


def new_files(spark: SparkSession, files: DataFrame, store: str, batch: int) -> DataFrame:
    """The files that no batch up to ``batch`` has counted."""
    processed = read_if_there(spark, f"{store}/processed") if batch else None
    if processed is None:
        return files
    return files.join(processed.where(F.col("batch").cast("int") <= batch).select("file_id"), "file_id", "left_anti")


def fold_day(spark: SparkSession, files: DataFrame, store: str, day: str, last: int) -> None:
    """Count the new files of one day and write the merged table and bookkeeping for it."""
    start = F.lit(day).cast("date")
    todays = files.where((F.col("landed_at") >= start.cast("timestamp")) & (F.col("landed_at") < F.date_add(start, 1).cast("timestamp")))
    fresh_files = new_files(spark, todays, store, last).select("file_id", "text").dropDuplicates(["file_id"])
    merged = count_tokens(fresh_files, letter_run_tokens("text"))
    if last:
        before = spark.read.parquet(f"{store}/counts/batch={last}")
        merged = before.unionByName(merged).groupBy("token").agg(F.sum("n").cast("bigint").alias("n"))
    merged.write.mode("overwrite").parquet(f"{store}/counts/batch={last + 1}")
    fresh_files.select("file_id").write.mode("overwrite").parquet(f"{store}/processed/batch={last + 1}")
    spark.createDataFrame([(day,)], "day string").write.mode("overwrite").parquet(f"{store}/done/batch={last + 1}")


def update_store(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Bring the stored counts up to date with ``files`` day by day; returns the current table."""
    last = last_batch(spark, store)
    for day in landing_days(new_files(spark, files.select("file_id", "landed_at"), store, last)):
        fold_day(spark, files, store, day, last)
        last += 1
    if not last:
        return spark.createDataFrame([], "token string, n bigint")
    return spark.read.parquet(f"{store}/counts/batch={last}")


def incremental_word_counts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Letter-run word counts kept current day by day in a stored table; returns that table."""
    files = read_wiki_files(spark, folder).select("file_id", "text", "landed_at")
    return update_store(spark, files, store or fresh_folder(spark, "incremental-word-counts"))
