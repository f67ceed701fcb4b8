"""The corpus: landed encyclopedia files, de-duplicated deliveries, and their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import file_lines
from loomstat.sources.tables import read_table

CORPUS_COLUMNS = ("file_id", "shard", "path", "text")


def read_wiki_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw landing table, read with its declared schema."""
    return read_table(spark, folder, "wiki_files")


def distinct_files(raw: DataFrame, columns: tuple[str, ...] = CORPUS_COLUMNS) -> DataFrame:
    """One row per ``file_id``: repeated deliveries of a file are identical, so keep any one.

    Equal texts under distinct ids stay distinct files. The rows are dealt out by ``file_id``,
    which also spreads the work on a few very large inputs. Jobs that run often should read the
    clean table that :func:`ingest_wiki_files` writes, which pays this step once.
    """
    return raw.select(*columns).repartition("file_id").distinct()


def without_repeats(raw: DataFrame, columns: tuple[str, ...] = CORPUS_COLUMNS) -> DataFrame:
    """The same rows as :func:`distinct_files`, for a table read from Parquet, without moving any text.

    Repeats are found by ``file_id`` and the place of each row in its Parquet file. What has to be left
    out are few such places, so that Spark can send them to the rows.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    placed = raw.select("file_id", place.alias("place"))
    repeated = placed.groupBy("file_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    surplus = placed.join(repeated, "file_id").where("place <> first").select("place")
    return raw.select(*columns, place.alias("place")).join(surplus, "place", "left_anti").select(*columns)


def corpus_files(spark: SparkSession, folder: str, columns: tuple[str, ...] = CORPUS_COLUMNS) -> DataFrame:
    """The distinct files of a data folder, as the corpus jobs read them.

    A table that Spark reads in fewer parts than it has cores is dealt out anew, as it would leave cores idle.
    """
    raw = read_wiki_files(spark, folder)
    if raw.select("file_id").rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return distinct_files(raw, columns)
    return without_repeats(raw, columns)


def clean_documents(raw: DataFrame) -> DataFrame:
    """The clean document table: one row per file_id, text kept byte for byte, plus ``n_chars``."""
    docs = distinct_files(raw, ("file_id", "shard", "path", "text", "landed_at"))
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def ingest_wiki_files(raw: DataFrame, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land the raw files as a document table partitioned by shard.

    Returns ``(documents, report)`` where ``report`` has one row with ``input_rows``,
    ``files`` and ``dropped_repeats`` (deliveries removed). When ``out_path`` is given the
    documents are written there as Parquet, one folder per shard.
    """
    docs = clean_documents(raw)
    if out_path is not None:
        docs.write.mode("overwrite").partitionBy("shard").parquet(out_path)
    report = raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_distinct("file_id").alias("files"),
    ).withColumn("dropped_repeats", F.col("input_rows") - F.col("files"))
    return docs, report


def line_rows(files: DataFrame, keep: tuple[str, ...] = ("file_id", "shard")) -> DataFrame:
    """One row per line of each file: ``keep`` columns, ``line_no`` (0-based) and ``line``."""
    return files.select(*keep, F.posexplode(file_lines("text")).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int")
    )


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 length of a string in bytes."""
    return F.octet_length(text).cast("bigint")
