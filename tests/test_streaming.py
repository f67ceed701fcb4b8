"""Streaming and incremental jobs: batch-size independence, restarts and repeated deliveries."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from loomstat.plans import corpus as Q
from loomstat.plans import incremental as INC
from loomstat.session import shared_root
from loomstat.sources.tables import WIKI_FILES_SCHEMA

DAY = dt.datetime(2026, 2, 1, 8, 0)


def folder(spark, name):
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def wiki_rows():
    # Made-up files landing over three days; file 2 is delivered again on the last day.
    return [
        (1, "AA", "c/AA/1", "the cat sat", DAY),
        (2, "AA", "c/AA/2", "The Cat and the hat", DAY + dt.timedelta(hours=1)),
        (3, "AB", "c/AB/1", "", DAY + dt.timedelta(days=1)),
        (4, "AB", "c/AB/2", "cat café", DAY + dt.timedelta(days=1, hours=3)),
        (2, "AA", "c/AA/2", "The Cat and the hat", DAY + dt.timedelta(hours=1)),
    ]


def land(spark, rows, schema, batches):
    """Write the rows as one Parquet file per batch of row indices, in order."""
    landing = folder(spark, "landing")
    for i, idx in enumerate(batches):
        spark.createDataFrame([rows[j] for j in idx], schema).coalesce(1).write.parquet(f"{landing}/b={i:03d}")
    return landing


def expected_counts(spark):
    files = spark.createDataFrame(wiki_rows(), WIKI_FILES_SCHEMA).dropDuplicates(["file_id"])
    return {r["token"]: r["n"] for r in Q.word_counts(files, "letter_run").collect()}


def test_incremental_counts_resume_without_double_counting(spark):
    files = spark.createDataFrame(wiki_rows(), WIKI_FILES_SCHEMA)
    store = folder(spark, "store")
    first_day = files.where(F.to_date("landed_at") == F.lit("2026-02-01").cast("date"))
    INC.update_store(spark, first_day, store)
    INC.update_store(spark, first_day, store)
    final = INC.update_store(spark, files, store)
    assert {r["token"]: r["n"] for r in final.collect()} == expected_counts(spark)
    assert INC.last_batch(spark, store) == 2


def test_incremental_counts_take_late_files_of_finished_and_earlier_days(spark, tmp_path):
    from datetime import datetime

    rows = [(1, "one two", datetime(2026, 2, 2, 5)), (2, "two", datetime(2026, 2, 2, 9)), (3, "one three", datetime(2026, 2, 1, 7))]
    schema = "file_id long, text string, landed_at timestamp"
    for count in (1, 2, 3):
        table = INC.update_store(spark, spark.createDataFrame(rows[:count], schema), str(tmp_path / "store"))
    assert {row.token: row.n for row in table.collect()} == {"one": 2, "two": 2, "three": 1}
