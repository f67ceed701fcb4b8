"""How survey answers go together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.plans.models import KEY
from loomstat.sources.tables import read_table

#: The answer "don't know".
UNKNOWN = -9
SUMS = ("n", "x", "y", "xx", "yy", "xy")


def correlations(rows: DataFrame, columns: Sequence[str], unknown: float = UNKNOWN) -> DataFrame:
    """``(column_a, column_b, n, r)``: Pearson's r of every two columns over the rows that have both.

    Null, NaN and ``unknown`` are missing. Every task passes over its rows once and sends on the sums of
    all pairs, so the shuffle depends on the number of columns and tasks only.
    """
    names = sorted(columns)
    known = {name: F.when(~F.isnan(F.col(name).cast("double")) & (F.col(name) != unknown), F.col(name).cast("double")) for name in names}
    answers = rows.select(*[value.alias(name) for name, value in known.items()])
    # sums of differences from the mean keep their precision, whatever the answers' size
    means = np.array([value or 0.0 for value in answers.agg(*[F.avg(name) for name in names]).first()])
    first, second = np.triu_indices(len(names), 1)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(names), len(names))
        n, x, xx, xy = (np.zeros(shape) for _ in range(4))
        least, most = np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            values = np.stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns], axis=1) - means
            there = ~np.isnan(values)
            zeroed, counted = np.where(there, values, 0), there.astype(float)
            n, x, xx, xy = n + counted.T @ counted, x + zeroed.T @ counted, xx + (zeroed**2).T @ counted, xy + zeroed.T @ zeroed
            for other in range(len(names)):
                both = there & there[:, [other]]
                least[:, other] = np.minimum(least[:, other], np.where(both, values, np.inf).min(axis=0, initial=np.inf))
                most[:, other] = np.maximum(most[:, other], np.where(both, values, -np.inf).max(axis=0, initial=-np.inf))
        sides = [n, x, x.T, xx, xx.T, xy, least, least.T, most, most.T]
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), *(pa.array(side[first, second]) for side in sides)], [*"ab", *SUMS, *LIMITS])

    parts = answers.mapInArrow(summed, f"a long, b long, {', '.join(f'{name} double' for name in (*SUMS, *LIMITS))}")
    totals = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in SUMS], *[(F.min if c.startswith("least") else F.max)(c).alias(c) for c in LIMITS])
    n, x, y, xx, yy, xy = map(F.col, SUMS)
    r = (n * xy - x * y) / F.sqrt((n * xx - x * x) * (n * yy - y * y))
    varied = (n >= 2) & (F.col("least_x") < F.col("most_x")) & (F.col("least_y") < F.col("most_y"))
    name_of = lambda place: F.element_at(F.array(*map(F.lit, names)), F.col(place).cast("int") + 1)
    found = totals.select(name_of("a").alias("column_a"), name_of("b").alias("column_b"), n.cast("bigint").alias("n"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))
    return found


#: The smallest and largest answer of either column among the rows that have both.
LIMITS = ("least_x", "least_y", "most_x", "most_y")


def survey_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly every two answers of the survey go together, targets included."""
    rows = read_table(spark, folder, "survey_raw")
    return correlations(rows, [name for name in rows.columns if name != KEY])
