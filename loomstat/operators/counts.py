"""Counting, frequency bands, top-k and bag merges of token and pair counts.

All counts are ``groupBy(...).count()``: Spark plans a partial aggregate before the shuffle
(the map-side combine) and a final one after it, so a hot token costs one row per partition
in the shuffle, never one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_tokens(df: DataFrame, tokens: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and ``token``."""
    return df.select(*keep, F.explode(tokens).alias("token"))


def count_by(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Occurrences of each key combination as a BIGINT column ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def count_tokens(df: DataFrame, tokens: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """``(by..., token, n)``: occurrences of each token in the ``tokens`` array column."""
    return count_by(explode_tokens(df, tokens, by), (*by, "token"))


def explode_pairs(df: DataFrame, pairs: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per pair occurrence from an ``array<struct<w1, w2>>`` column."""
    return df.select(*keep, F.inline(pairs))


def in_band(counts: DataFrame, centre: int = 1000, radius: int = 10, n: str = "n") -> DataFrame:
    """Keep final counts strictly inside the band: ``|n - centre| < radius``.

    Applied after the final aggregate, never to partial sums; ``radius=1`` keeps exactly
    ``centre``.
    """
    return counts.where(F.abs(F.col(n) - F.lit(centre)) < F.lit(radius))


def ranked_top_k(counts: DataFrame, k: int, keys: tuple[str, ...], n: str = "n") -> DataFrame:
    """The ``k`` rows with the largest ``n`` (ties by ``keys`` ascending) and a 1-based ``rank``.

    ``orderBy(...).limit(k)`` is planned as a bounded top-k per partition followed by one
    merge of at most ``k`` rows per partition; the rank is then numbered over those ``k``
    rows only.
    """
    order = [F.desc(n), *[F.asc(key) for key in keys]]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_k(counts: DataFrame, k: int, keys: tuple[str, ...]) -> DataFrame:
    """A repeatable choice of ``k`` rows: the first ``k`` by ``keys`` in binary order."""
    return counts.orderBy(*[F.asc(key) for key in keys]).limit(k)


def top_k_per_group(
    counts: DataFrame, group: str, k: int, keys: tuple[str, ...], n: str = "n", buckets: int = 64
) -> DataFrame:
    """Top ``k`` rows per ``group`` with ``rank``, safe when one group holds most rows.

    A plain window over ``group`` sorts a whole group in one task. Instead, rows are first
    ranked within ``(group, bucket)`` where the bucket is a hash of the key, keeping ``k``
    candidates per bucket; the exact top ``k`` of a group is always among its buckets'
    candidates, so the second window sees at most ``k * buckets`` rows per group.
    """
    order = [F.desc(n), *[F.asc(key) for key in keys]]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    candidates = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank", "_bucket")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def merge_counts(*counts: DataFrame, keys: tuple[str, ...] = ("token",), n: str = "n") -> DataFrame:
    """Bag union of count tables, summed by key: a table given twice counts twice."""
    if not counts:
        raise ValueError("merge_counts needs at least one count table")
    union = counts[0].select(*keys, n)
    for other in counts[1:]:
        union = union.unionByName(other.select(*keys, n))
    return union.groupBy(*keys).agg(F.sum(n).cast("bigint").alias(n))


def merge_listed(per_group: DataFrame, listed: DataFrame, group: str, keys: tuple[str, ...], n: str = "n") -> DataFrame:
    """Bag merge of per-group counts for a list of groups that may repeat.

    ``listed`` has one row per list entry (``group`` column). Each entry contributes its
    group's counts once, so a group listed twice contributes twice. The list is aggregated to
    ``(group, times)`` first; it is as long as the user's list of inputs.
    """
    times = listed.groupBy(group).agg(F.count(F.lit(1)).alias("_times"))
    weighted = per_group.join(F.broadcast(times), group).select(*keys, (F.col(n) * F.col("_times")).alias(n))
    return weighted.groupBy(*keys).agg(F.sum(n).cast("bigint").alias(n)).where(F.col(n) > 0)
