"""Bounded-memory estimates: distinct counts and heavy hitters from mergeable sketches.

Both sketches are aggregate functions with partial aggregation, so each task builds a small
sketch of its own rows and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(tokens: DataFrame, group: str, key: str = "token", lg_k: int = 14) -> DataFrame:
    """``(group, approx_distinct)`` from an HLL sketch per group (about 0.8% error at lg_k=14).

    Small cardinalities are held as exact coupon lists inside the sketch.
    """
    return tokens.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k)).cast("bigint").alias("approx_distinct")
    )


def approx_top(tokens: DataFrame, k: int = 100, key: str = "token", tracked: int = 10000) -> DataFrame:
    """``(token, approx_n)`` for the ``k`` heaviest tokens from a frequent-items sketch.

    With ``tracked`` map slots the count error stays within about ``3.5 / tracked`` of the
    number of occurrences.
    """
    top = tokens.agg(F.expr(f"approx_top_k({key}, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias(key), F.col("count").cast("bigint").alias("approx_n"))
