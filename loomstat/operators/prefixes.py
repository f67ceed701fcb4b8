"""Growing shard prefixes: counts over the first k shards in name order, for every k.

Instead of recounting the corpus once per prefix, each key is counted once per shard; a
running sum per key over the shard order then gives its count at every prefix where it
changes, and the count holds until the key's next shard. Windows are partitioned by key, so
a window partition never holds more rows than there are shards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.operators.counts import top_k_per_group
from loomstat.session import shared_root
from loomstat.sources.tables import read_if_there


def shard_order(files: DataFrame, shard: str = "shard") -> DataFrame:
    """``(shard, prefix_size)``: 1-based position of each shard present, in name order.

    One row per shard folder; the window runs over that short list only.
    """
    shards = files.select(shard).distinct()
    return shards.withColumn("prefix_size", F.row_number().over(Window.orderBy(shard)).cast("int"))


def running_counts(per_shard: DataFrame, order: DataFrame, keys: tuple[str, ...], shard: str = "shard") -> DataFrame:
    """``(*keys, prefix_size, n, next)``: a row for each prefix at which the count of a key changes.

    The count ``n`` holds from that prefix until the one before ``next``, the key's next change.
    """
    by_key = Window.partitionBy(*keys).orderBy("prefix_size")
    return per_shard.join(F.broadcast(order), shard).select(
        *keys,
        "prefix_size",
        F.sum("n").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint").alias("n"),
        F.lead("prefix_size").over(by_key).alias("next"),
    )


def at_every_prefix(changes: DataFrame, order: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of :func:`running_counts` repeated for every prefix at which they hold."""
    shards = order.select(F.max("prefix_size")).scalar()
    held = F.sequence(F.col("prefix_size"), F.coalesce(F.col("next") - 1, shards))
    return changes.select(*keys, "n", F.explode(held).alias("prefix_size"))


def cumulative_band(
    per_shard: DataFrame,
    order: DataFrame,
    keys: tuple[str, ...],
    centre: int = 1000,
    radius: int = 10,
    shard: str = "shard",
) -> DataFrame:
    """``(last_shard, *keys, n)`` for every prefix whose running count of a key is in the band.

    ``per_shard`` holds ``(shard, *keys, n)``; ``order`` is :func:`shard_order`.
    """
    running = running_counts(per_shard, order, keys, shard)
    spans = at_every_prefix(running.where(F.abs(F.col("n") - F.lit(centre)) < F.lit(radius)), order, keys)
    names = order.select(F.col(shard).alias("last_shard"), "prefix_size")
    return spans.join(F.broadcast(names), "prefix_size").select("last_shard", *keys, "n")


def cumulative_top(per_shard: DataFrame, order: DataFrame, keys: tuple[str, ...], k: int = 100, shard: str = "shard") -> DataFrame:
    """``(last_shard, rank, *keys, n)``: the ``k`` most frequent keys of every prefix.

    Counts only grow from prefix to prefix, and so does what it takes to be among the top ``k``. The
    keys that change at a prefix give a lower bound for it there. A key below the bound at its last
    change stays below it, so only the few keys above are followed over the prefixes where they hold.
    """
    shared_root(per_shard.sparkSession)
    running = running_counts(per_shard, order, keys, shard).checkpoint()
    reached = top_k_per_group(running.select("prefix_size", *keys, "n"), "prefix_size", k, keys).where(F.col("rank") == k)
    upto = Window.orderBy("prefix_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = order.join(reached.select("prefix_size", "n"), "prefix_size", "left").select(
        "prefix_size", F.col(shard).alias("last_shard"), F.coalesce(F.max("n").over(upto), F.lit(0)).alias("least")
    ).checkpoint()
    hopeful = running.join(F.broadcast(least), "prefix_size").where("n >= least").select(running.columns)
    followed = at_every_prefix(hopeful, order, keys).join(F.broadcast(least), "prefix_size").where("n >= least")
    return top_k_per_group(followed, "prefix_size", k, keys).select("last_shard", "rank", *keys, "n")


def vocabulary_growth(per_shard: DataFrame, order: DataFrame, key: str = "token", shard: str = "shard") -> DataFrame:
    """``(prefix_size, last_shard, words, distinct_words)`` for every prefix.

    A word joins the vocabulary at the first shard it appears in, so distinct words at prefix
    k are the words first seen at or before k: one aggregate per key, then running sums over
    the short list of shards.
    """
    indexed = per_shard.join(F.broadcast(order), shard)
    firsts = indexed.groupBy(key).agg(F.min("prefix_size").alias("prefix_size"))
    new_words = firsts.groupBy("prefix_size").agg(F.count(F.lit(1)).alias("_new"))
    occurrences = indexed.groupBy("prefix_size").agg(F.sum("n").alias("_words"))
    grown = order.join(new_words, "prefix_size", "left").join(occurrences, "prefix_size", "left")
    upto = Window.orderBy("prefix_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grown.select(
        F.col("prefix_size").cast("int"),
        F.col(shard).alias("last_shard"),
        F.sum(F.coalesce("_words", F.lit(0))).over(upto).cast("bigint").alias("words"),
        F.sum(F.coalesce("_new", F.lit(0))).over(upto).cast("bigint").alias("distinct_words"),
    )


def write_per_prefix(result: DataFrame, order: DataFrame, out: str, lines_by: tuple[str, ...] = (), at_once: int = 8) -> list[str]:
    """Write each prefix's rows to ``out/last_shard=<shard>``, resuming after a stop.

    The tables are Parquet, or with ``lines_by`` one text file of tab-separated lines in that order,
    for short lists. Prefixes are written in their order, ``at_once`` side by side, and marked under
    ``out/_written`` once their folders are complete. Marked ones are skipped; a prefix without rows
    gets an empty table. Returns the prefixes written by this call.
    """
    spark = result.sparkSession
    marks = read_if_there(spark, f"{out}/_written")
    done = set() if marks is None else {row.last_shard for row in marks.collect()}
    todo = [row.shard for row in order.orderBy("prefix_size").collect() if row.shard not in done]
    rows = result.persist()

    def write(shard: str) -> None:
        own, path = rows.where(F.col("last_shard") == shard).drop("last_shard"), f"{out}/last_shard={shard}"
        if lines_by:
            own.coalesce(1).sortWithinPartitions(*lines_by).write.mode("overwrite").csv(path, sep="\t")
        else:
            own.write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(at_once) as pool:
        for start in range(0, len(todo), at_once):
            now = todo[start : start + at_once]
            list(pool.map(inheritable_thread_target(spark)(write), now))
            spark.createDataFrame([(shard,) for shard in now], "last_shard string").coalesce(1).write.mode("append").parquet(f"{out}/_written")
    rows.unpersist()
    return todo


def read_per_prefix(spark: SparkSession, out: str, schema: str, lines: bool = False) -> DataFrame:
    """The rows that :func:`write_per_prefix` has written, with ``last_shard`` behind ``schema``."""
    reader = spark.read.schema(f"{schema}, last_shard string")
    return reader.csv(out, sep="\t") if lines else reader.parquet(out)
