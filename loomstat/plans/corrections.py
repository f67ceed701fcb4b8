"""Stored word counts that stay right when delivered files are corrected, withdrawn or restored.

A change is (file_id, version, text): what a file holds from that version on, or null if it is withdrawn.
A batch of changes takes the words of the files' former texts out of the stored table and adds those
of the new ones, as signed counts. Changes no newer than what is stored do nothing, so batches may
come in any order, be cut in any way, and be repeated.

The store is a folder with one folder for each batch, holding the texts it changed and the whole count
table after it. A batch exists once it is listed as complete, so a stopped one is as if it never ran.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.text import computed_once, letter_run_tokens
from loomstat.sources.runs import latest, mark_complete
from loomstat.sources.tables import read_if_there

COUNTS = "token string, files bigint, n bigint"


def newest(texts: DataFrame) -> DataFrame:
    """The latest version of each file."""
    ranked = texts.withColumn("_rank", F.row_number().over(Window.partitionBy("file_id").orderBy(F.desc("version"))))
    return ranked.where("_rank = 1").drop("_rank")


def stored_texts(spark: SparkSession, store: str) -> DataFrame | None:
    """Every version of every file that complete batches have brought; None before the first."""
    runs = read_if_there(spark, f"{store}/published")
    return None if runs is None else spark.read.parquet(*[f"{store}/{row.run}/texts" for row in runs.select("run").distinct().collect()])


def signed_counts(texts: DataFrame, sign: int) -> DataFrame:
    """``(token, files, n)`` of the texts, one row for each file, times ``sign``.

    A text tells its words once more without repeats, so that tasks add up files and occurrences before the shuffle.
    """
    both = lambda words: F.array(F.struct(F.lit(0).alias("files"), words.alias("words")), F.struct(F.lit(1).alias("files"), F.array_distinct(words).alias("words")))
    told = texts.select(F.inline(computed_once(letter_run_tokens("text"), both))).select("files", F.explode("words").alias("token"))
    return told.groupBy("token").agg((sign * F.sum("files")).alias("files"), (sign * F.sum(1 - F.col("files"))).alias("n"))


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: one row per word that occurs, with the files that hold it and its occurrences."""
    run = latest(spark, store)
    return spark.createDataFrame([], COUNTS) if run is None else spark.read.parquet(f"{run}/counts")


def apply_changes(spark: SparkSession, store: str, changes: DataFrame) -> DataFrame:
    """Bring the stored counts up to date with a batch of changes; returns the table.

    Only texts of changed files are read again. Repeated rows count once; of several versions of a
    file, the last counts.
    """
    new, before = newest(changes.select("file_id", "version", "text")), stored_texts(spark, store)
    run = f"batch-{uuid.uuid4().hex[:12]}"
    if before is None:
        new.write.parquet(f"{store}/{run}/texts")
        total = signed_counts(spark.read.parquet(f"{store}/{run}/texts"), 1)
    else:
        versions = before.groupBy("file_id").agg(F.max("version").alias("stored"))
        fresh = new.join(versions, "file_id", "left").where("stored is null or version > stored")
        fresh.select("file_id", "version", "text").write.parquet(f"{store}/{run}/texts")
        fresh = spark.read.parquet(f"{store}/{run}/texts")
        old = newest(before.join(fresh.select("file_id"), "file_id", "left_semi"))
        changed = signed_counts(old, -1).unionByName(signed_counts(fresh, 1))
        total = current_counts(spark, store).unionByName(changed).groupBy("token").agg(F.sum("files").alias("files"), F.sum("n").alias("n"))
    total.where("n > 0").write.parquet(f"{store}/{run}/counts")
    mark_complete(spark, store, run)
    return current_counts(spark, store)
