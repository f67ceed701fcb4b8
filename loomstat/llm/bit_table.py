"""A bit table of fixed size that stands for any number of keys.

It tells which rows cannot match a set of keys, so that only the others need a shuffle. A table
too small for its keys lets more rows through and never fewer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bit_table(keys: DataFrame) -> Broadcast:
    """The table of the hashes in the only column of ``keys``, which are longs."""
    bit = F.pmod(keys[keys.columns[0]], F.lit(BITS))
    words = keys.select(F.floor(bit / 32).cast("int").alias("at"), (bit % 32).cast("int").alias("shift"))
    words = words.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, shift)")).alias("value")).where("at is not null")
    found = words.toArrow().to_pandas()
    table = np.zeros(BITS // 32, np.uint32)
    table[found["at"].to_numpy(np.int64)] = found["value"].to_numpy(np.int64).astype(np.uint32)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes.astype(np.int64) % BITS
    return (table[bits // 32] >> (bits % 32).astype(np.uint32)) & 1 > 0


def possible(column: Column, keys: DataFrame) -> Column:
    """Whether a value may be among those of the only column of ``keys``; false is certain."""
    table = bit_table(keys.select(F.xxhash64(keys[keys.columns[0]])))

    @F.pandas_udf("boolean")
    def listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(table.value, hashes.to_numpy()))

    return listed(F.xxhash64(column))


def without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not among the ``keys``. Few other rows are shuffled."""
    keys = keys.select(column)
    maybe = possible(F.col(column), keys)
    return rows.where(~maybe).unionByName(rows.where(maybe).join(keys, column, "left_anti").select(rows.columns))
