"""Running totals and as-of joins over rows in order, without one task per group.

A window over a group sorts the whole group in one task. Here the rows are range-partitioned by group
and order instead, so a large group is spread over many tasks. Each partition adds up its own rows,
and a table with one row per partition and group brings in what came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.session import shared_root


def running_totals(rows: DataFrame, group: str, order: tuple[str, ...], sums: tuple[str, ...] = (), largest: tuple[str, ...] = ()) -> DataFrame:
    """The rows with ``running_<column>`` for each column: the sum, or the largest value, over the
    row itself and all rows of its ``group`` before it in ``order``. Nulls add nothing.

    Rows that are equal in ``order`` follow each other in any order; make it unique where that matters.
    """
    spark = rows.sparkSession
    shared_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # stored once: range boundaries are sampled anew for every use
    ranged = rows.repartitionByRange(partitions, group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in largest]
    parts = ranged.groupBy("_part", F.col(group).alias("_group")).agg(*totals)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", "_group", *[F.sum(c).over(earlier).alias(f"_{c}") for c in sums], *[F.max(c).over(earlier).alias(f"_{c}") for c in largest])
    here = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.withColumns({f"running_{c}": F.sum(c).over(here) for c in sums} | {f"running_{c}": F.max(c).over(here) for c in largest}).join(
        before.withColumnRenamed("_part", "_earlier"), (F.col("_part") == F.col("_earlier")) & F.col(group).eqNullSafe(F.col("_group"))
    )
    zero = F.lit(0)
    return joined.select(
        *rows.columns,
        *[(F.coalesce(f"running_{c}", zero) + F.coalesce(f"_{c}", zero)).alias(f"running_{c}") for c in sums],
        *[F.greatest(f"running_{c}", f"_{c}").alias(f"running_{c}") for c in largest],
    )


def state_as_of(events: DataFrame, questions: DataFrame, group: str, time: str, key: str, sums: tuple[str, ...]) -> DataFrame:
    """For each question, what the events of its group up to its time add up to.

    ``events`` has group, time, ``key`` and the columns to sum; ``questions`` has group, time and any
    others. An event at the very time of a question counts. Adds the ``sums`` (0 if nothing has
    happened yet) and ``last``, a struct of time and key of the latest event, the largest key of several.
    """
    asked = questions.select(group, time, F.lit(1).alias("_asked"), F.struct(*questions.columns).alias("_question"))
    happened = events.select(group, time, F.lit(0).alias("_asked"), F.struct(F.col(time).alias("time"), F.col(key).alias("key")).alias("last"), *sums)
    both = happened.unionByName(asked, allowMissingColumns=True)
    totals = running_totals(both, group, (time, "_asked"), sums, ("last",)).where("_asked = 1")
    return totals.select("_question.*", *[F.col(f"running_{c}").alias(c) for c in sums], F.col("running_last").alias("last"))


def overlapping_pairs(spans: DataFrame, key: str, start: str, end: str, cell: Column | int) -> DataFrame:
    """(a, b, shared): every two spans that have time in common, once each, with ``a`` < ``b``.

    ``start`` and ``end`` are whole numbers, the end not included. Time is cut into cells of width
    ``cell``. A span lies in every cell that it touches, so a long one is spread over many tasks; a
    pair is found only in the cell where the later of the two begins.
    """
    width = cell if isinstance(cell, Column) else F.lit(cell)
    number = lambda at: F.floor(at / width).cast("long")
    spans = spans.where(F.col(start) < F.col(end)).select(F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"))
    present = spans.select("*", F.explode(F.sequence(number(F.col("start")), number(F.col("end") - 1))).alias("cell")).alias("x")
    begun = spans.withColumn("cell", number(F.col("start"))).alias("y")
    first = (F.col("x.start") < F.col("y.start")) | ((F.col("x.start") == F.col("y.start")) & (F.col("x.key") < F.col("y.key")))
    pairs = present.join(begun, F.col("x.cell") == F.col("y.cell")).where(first & (F.col("y.start") < F.col("x.end")))
    return pairs.select(
        F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"), (F.least("x.end", "y.end") - F.col("y.start")).alias("shared")
    )
