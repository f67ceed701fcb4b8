"""Groups of equal texts, found by naming blocks and never by trusting a hash.

Every text is cut into blocks of a fixed size. The distinct blocks are sorted, and the place of a
block in that order is its name. Then neighbouring names form pairs, the distinct pairs are sorted
and named in the same way, and so on until each text has a single name. Texts are equal exactly if
they took equally many levels and ended with the same name.

Only distinct blocks are shuffled as text. Names find their way back to the texts by 128-bit hashes,
after a check that no two of the distinct blocks share one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import whole_text
from loomstat.llm.quality_rules import bound
from loomstat.session import shared_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for the missing right half of a pair; names start at 0.
NOTHING = -1


def folded(column: str) -> Column:
    """The text with only ``A-Z`` in lower case; null is empty."""
    text = whole_text(column)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def blocks(text: Column, size: int) -> Column:
    """The bytes of a text in blocks of ``size``; the last may be shorter, and there is at least one."""
    return bound(
        text.cast("binary"),
        lambda data: F.transform(
            F.sequence(F.lit(1), F.greatest(F.octet_length(data), F.lit(1)), F.lit(size)), lambda start: F.substring(data, start, F.lit(size))
        ),
    )


def marks(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def sorted_names(values: DataFrame) -> DataFrame:
    """The distinct rows of ``values`` with an integer ``name`` each, by their sorted order."""
    return values.distinct().sortWithinPartitions(*values.columns).withColumn("name", F.monotonically_increasing_id())


def name_blocks(texts: DataFrame, size: int, seed: int) -> DataFrame | None:
    """(mark, name) of every distinct block; None if two blocks share a mark."""
    cut = texts.select(F.explode(blocks(F.col("text"), size)).alias("block"))
    named = sorted_names(cut).select(marks(F.col("block"), seed).alias("mark"), "name").checkpoint()
    return named if named.groupBy("mark").count().where("count > 1").isEmpty() else None


def name_pairs(names: DataFrame) -> DataFrame:
    """(row, at, name) with half as many names, from those of the level below."""
    side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
    pairs = names.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("place")).agg(side(0).alias("left"), F.coalesce(side(1), F.lit(NOTHING)).alias("right"))
    pairs = pairs.checkpoint()
    named = sorted_names(pairs.select("left", "right")).checkpoint()
    return pairs.join(named, ["left", "right"]).select("row", F.col("place").alias("at"), "name")


def group_equal_texts(
    texts: DataFrame, carry: Sequence[Column] = (), id_column: str = "doc_id", text_column: str = "text", block_bytes: int = 8192
) -> DataFrame:
    """The group of equal texts that each row belongs to, one row per input row.

    Texts are compared after lower-casing ``A-Z`` alone; a null text is an empty one. Columns: the
    id, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` (true for one row of each
    group, that with the largest id; of repeated ids any one) and ``carry``, expressions over the
    folded text in the column ``text``. Null ids count as the smallest. ``block_bytes`` never changes
    a result.
    """
    shared_root(texts.sparkSession)
    rows = texts.select(F.col(id_column).alias("id"), folded(text_column).alias("text"))
    named, seed = None, 0
    while named is None:
        named, seed = name_blocks(rows, block_bytes, seed), seed + 1
    placed = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.transform(blocks(F.col("text"), block_bytes), lambda block: marks(block, seed - 1)).alias("marks"),
        F.struct(F.lit(0), *carry).alias("carry"),
    ).checkpoint()
    names = placed.select("row", "id", F.size("marks").alias("size"), F.posexplode("marks").alias("at", "mark")).join(named, "mark")
    ended = names.where("size = 1").select("row", F.lit(0).alias("level"), "name")
    names, level = names.where("size > 1").select("row", "at", "name").checkpoint(), 0
    while not names.isEmpty():
        names, level = name_pairs(names).checkpoint(), level + 1
        # a text ends at the level where its last two names become one
        open_rows = names.where("at = 1").select("row")
        ended = ended.union(names.join(open_rows, "row", "left_anti").select("row", F.lit(level), "name"))
        names = names.join(open_rows, "row", "left_semi").checkpoint()
    whole = placed.select("row", "id").join(ended, "row").checkpoint()
    groups = whole.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep")).where("group_size > 1")
    copies = whole.join(groups, ["level", "name"]).select("row", "keep", "group_size")
    return placed.join(copies, "row", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        *(F.col("carry")[field.name].alias(field.name) for field in placed.schema["carry"].dataType.fields[1:]),
    )
