"""Groups of texts whose sets of word n-grams are alike, by an exact set similarity join.

Only groups are wanted, not all pairs, and that is what makes large groups affordable:

* Equal sets are one set.
* A set with a partner shares many of its smallest hashes with others. Counting those drops the
  sets that have no partner, whatever passages they have in common with other texts.
* The rest get index lists of their rarest n-grams. Each set is first compared with the leader of
  a list only, and takes over the leader's answers if the two are alike. The leader is the set
  with the fewest n-grams of its own: among edited copies, the least edited one.
* Then a list matters only where it holds sets of different groups. It is read in blocks by size
  and position, and blocks that cannot reach the similarity are skipped. A small bit mark of every
  set bounds what two sets have in common, so that most of the other pairs never leave the list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.batches import WordHashes, lowered_words, sliced, whole_text
from loomstat.llm.bit_table import bit_table, may_hold, possible
from loomstat.llm.components import connected
from loomstat.session import fresh_folder, shared_root

BLOCK = 64
MARK_BITS = 512


def ngram_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of the whole if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    value = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        value = (value ^ words[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return np.unique(value)


def set_name(values: np.ndarray) -> int:
    """Forty bits that stand for a set while partners are counted."""
    return xxhash.xxh3_64_intdigest(values.tobytes()) >> 24


def mark(values: np.ndarray) -> bytes:
    """For each of ``MARK_BITS`` slots, whether an odd number of elements falls into it.

    The marks of two sets differ in no more bits than the sets differ in elements.
    """
    slots = (values >> np.uint64(20)) % np.uint64(MARK_BITS)
    return np.packbits(np.bincount(slots.astype(np.int64), minlength=MARK_BITS) & 1).tobytes()


def least_shared(size: int, percent: int) -> int:
    """How many elements a set of this size has in common with any partner, at least."""
    return -(-size * percent // 100)


def spare(size: int) -> int:
    """By how much the posted start of a set is longer than one common element needs."""
    return max(1, size // 8)


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sorted sets is ``percent`` of their union or more."""
    if percent * max(len(a), len(b)) > 100 * min(len(a), len(b)):
        return False
    shared = int(np.isin(a, b, assume_unique=True).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def ngram_sets(batches: Iterable[pa.RecordBatch], size: int, cache: dict[str, WordHashes]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches with the sets of their texts; ``cache`` keeps word hashes between batches."""
    hashes = cache.setdefault("words", WordHashes())
    for batch in sliced(batches):
        yield batch, [ngram_set(hashes.of(lowered_words(text)), size) for text in batch.column("text").to_pylist()]


def whole_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns behind the first, for each run of equal values in the first."""
    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        cuts = [0, *(np.flatnonzero(np.diff(columns[0])) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if waiting and start < end and waiting[-1][0][-1] != columns[0][start]:
                yield [np.concatenate(parts) for parts in zip(*waiting)][1:]
                waiting = []
            if start < end:
                waiting.append([column[start:end] for column in columns])
    if waiting:
        yield [np.concatenate(parts) for parts in zip(*waiting)][1:]


def list_pairs(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray, groups: np.ndarray, marks: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of one list, sorted by size, that are of different groups and can be alike."""
    bits = np.frombuffer(b"".join(marks), np.uint64).reshape(len(ids), -1)
    for start in range(0, len(ids), BLOCK):
        mine = slice(start, start + BLOCK)
        n, i, group = sizes[mine][:, None], places[mine][:, None], groups[mine][:, None]
        for other in range(start, len(ids), BLOCK):
            theirs = slice(other, other + BLOCK)
            m, j = sizes[theirs], places[theirs]
            if 100 * n[-1, 0] < percent * m[0]:
                break  # sizes only grow from here
            most = np.minimum(i, j) + np.minimum(n - i, m - j)  # elements before this one, and from it on
            x, y = np.nonzero((group != groups[theirs]) & (100 * most >= percent * (n + m - most)))
            total = sizes[mine][x] + m[y]
            most = (total - np.bitwise_count(bits[mine][x] ^ bits[theirs][y]).sum(axis=1, dtype=np.int64)) // 2
            fit = 100 * most >= percent * (total - most)
            if fit.any():
                yield np.stack([ids[mine][x[fit]], ids[theirs][y[fit]]])


class NgramGroups:
    """The steps of the join over the columns id and text."""

    def __init__(self, rows: DataFrame, size: int, percent: int):
        self.rows, self.size, self.percent = rows, size, percent

    def summaries(self) -> DataFrame:
        """(id, n, set) of every text; equal sets have an equal ``set``."""
        size, cache = self.size, {}

        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, sets in ngram_sets(batches, size, cache):
                digests = [xxhash.xxh3_128_digest(each.tobytes()) for each in sets]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())], ["id", "n", "set"])

        return self.rows.mapInArrow(found, "id long, n long, set binary")

    def with_partners(self) -> DataFrame:
        """(id) of one text for each set that may have a partner. No set with a partner is missing."""
        size, percent, cache = self.size, self.percent, {}

        def posted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()  # equal sets are posted once by each task
            for _, sets in ngram_sets(batches, size, cache):
                parts, names, needs = [np.zeros(0, np.uint64)], [], []
                for each in sets:
                    name = set_name(each)
                    if len(each) and name not in seen:
                        seen.add(name)
                        parts.append(each[: len(each) - least_shared(len(each), percent) + spare(len(each))])
                        names.append(name)
                        needs.append(spare(least_shared(len(each), percent)))
                lengths = list(map(len, parts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((np.concatenate(parts) >> np.uint64(16)).view(np.int64)), pa.array(np.repeat(np.array(names, np.int64), lengths)), pa.array(np.repeat(np.array(needs, np.int32), lengths))],
                    ["hash", "name", "need"],
                )

        def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            columns = [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches]
            if not columns:
                return
            hashes, names, needs = map(np.concatenate, zip(*columns))
            order = np.lexsort((names, hashes))
            hashes, names, needs = hashes[order], names[order], needs[order]
            same = hashes[1:] == hashes[:-1]
            other = same & (names[1:] != names[:-1])
            starts = np.flatnonzero(np.concatenate([[True], ~same]))
            several = np.add.reduceat(np.concatenate([[False], other]).astype(np.int64), starts) > 0
            first = np.concatenate([[True], ~same | other])
            fit = np.repeat(several, np.diff(np.append(starts, len(hashes)))) & first
            kept, at, counts = np.unique(names[fit], return_index=True, return_counts=True)
            part = kept % parts
            for number in np.unique(part):
                own = part == number
                packed = [pa.array([column[own].tobytes()], pa.binary()) for column in (kept, needs[fit][at].astype(np.int64), counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *packed], ["part", "name", "need", "n"])

        def enough(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [[np.frombuffer(b"".join(column.to_pylist()), np.int64) for column in batch.columns[1:]] for batch in batches]
            if found:
                names, needs, counts = map(np.concatenate, zip(*found))
                kept, first, at = np.unique(names, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(kept[np.bincount(at, counts, len(kept)) >= needs[first]])], ["name"])

        # the counts of each task travel packed, by parts of the names
        parts = int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lists = self.rows.mapInArrow(posted, "hash long, name long, need int").repartition("hash")
        return lists.mapInArrow(shared, "part long, name binary, need binary, n binary").repartition("part").mapInArrow(enough, "name long")

    def sets(self, names: DataFrame) -> DataFrame:
        """(id, hashes) of the sets with these names and of few others, with one text for each."""
        known, size, cache = bit_table(names), self.size, {}

        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, sets in ngram_sets(batches, size, cache):
                listed = may_hold(known.value, np.array([set_name(each) for each in sets], np.int64))
                taken = {xxhash.xxh3_128_digest(sets[row].tobytes()): row for row in np.flatnonzero(listed).tolist() if len(sets[row])}
                ids = batch.column("id").take(pa.array(taken.values(), pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(taken, pa.binary()), ids, pa.array([sets[row].tobytes() for row in taken.values()], pa.binary())], ["set", "id", "hashes"])

        return self.rows.mapInArrow(found, "set binary, id long, hashes binary").dropDuplicates(["set"]).drop("set")

    def frequent(self, sets: DataFrame, most: int = 200_000) -> np.ndarray:
        """The most frequent elements, the rarest first: at most ``most``. They order the lists only."""

        def elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "hashes"):
                values, counts = np.unique(np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts, pa.int64())], ["hash", "n"])

        counts = sets.mapInArrow(elements, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 4")
        rows = counts.orderBy(F.desc("n"), "hash").limit(most).toPandas()
        return rows["hash"].to_numpy(np.int64).view(np.uint64)[::-1]

    def index(self, sets: DataFrame) -> DataFrame:
        """(hash, id, n, at, own): the rarest elements of each set, so many that partners share one.

        ``own`` tells how many of a thousand elements of the set are not frequent.
        """
        percent = self.percent
        ranked = self.frequent(sets)
        order = np.argsort(ranked)
        table = self.rows.sparkSession.sparkContext.broadcast((ranked[order], (order + 1).astype(np.int64)))

        def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values, ranks = table.value
            for batch in sliced(batches, "hashes"):
                columns: list[list] = [[], [], [], [], []]
                for name, data in zip(batch.column("id").to_pylist(), batch.column("hashes").to_pylist()):
                    each = np.frombuffer(data, np.uint64)
                    rank = np.zeros(len(each), np.int64)
                    if len(values):
                        place = np.minimum(np.searchsorted(values, each), len(values) - 1)
                        rank = np.where(values[place] == each, ranks[place], 0)
                    kept = each[np.lexsort((each, rank))[: len(each) - least_shared(len(each), percent) + 1]]
                    for column, value in zip(columns, (kept.view(np.int64), np.full(len(kept), name), np.full(len(kept), len(each)), np.arange(len(kept)), np.full(len(kept), 1000 * (rank == 0).sum() // len(each)))):
                        column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in columns], ["hash", "id", "n", "at", "own"])

        return sets.mapInArrow(listed, "hash long, id long, n long, at long, own long")

    def marks(self, sets: DataFrame) -> DataFrame:
        """(id, mark) of the sets."""

        @F.pandas_udf("binary")
        def marked(hashes: pd.Series) -> pd.Series:
            return hashes.map(lambda data: mark(np.frombuffer(data, np.uint64)))

        return sets.select("id", marked("hashes").alias("mark"))

    def verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) whose sets are alike."""
        percent = self.percent

        @F.pandas_udf("boolean")
        def similar(left: pd.Series, right: pd.Series) -> pd.Series:
            return pd.Series([alike(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in zip(left, right)], dtype=bool)

        left = sets.where(possible(F.col("id"), pairs.select("a"))).select(F.col("id").alias("a"), F.col("hashes").alias("left"))
        right = sets.where(possible(F.col("id"), pairs.select("b"))).select(F.col("id").alias("b"), F.col("hashes").alias("right"))
        return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")

    def open_pairs(self, lists: DataFrame) -> DataFrame:
        """Pairs of sets of different groups in one list that can still be alike.

        The rows of a list come one after another, sorted by size and position.
        """
        percent = self.percent

        def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for members in whole_lists(batches):
                for found in list_pairs(*members, percent):
                    yield pa.RecordBatch.from_arrays([pa.array(found.min(axis=0)), pa.array(found.max(axis=0))], ["a", "b"])

        return lists.select("hash", "id", "n", "at", "component", "mark").mapInArrow(pairs, "a long, b long").distinct()

    def links(self) -> DataFrame:
        """Links between sets that join all groups together, from leaders and from open pairs."""
        sets = self.sets(self.with_partners()).checkpoint()
        spark, path = sets.sparkSession, fresh_folder(sets.sparkSession, "ngram-lists")
        one_list = Window.partitionBy("hash")
        led = self.index(sets).withColumns({"b": F.min_by("id", F.struct("own", "id")).over(one_list), "members": F.count("*").over(one_list)}).drop("own")
        led.where("members > 1").drop("members").write.parquet(path)  # stored once: each use would shuffle it anew
        lists = spark.read.schema(led.drop("members").schema).parquet(path)
        chosen = lists.where("id <> b").groupBy(F.col("id").alias("a"), "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")).checkpoint()
        near = self.verified(chosen, sets).checkpoint()
        grouped = self.marks(sets).join(connected(near), "id", "left").select("id", "mark", F.coalesce("component", "id").alias("component"))
        placed = lists.join(grouped, "id").select("hash", "id", "n", "at", "component", "mark").repartition("hash")
        ends = {"first": F.min("component").over(one_list), "last": F.max("component").over(one_list)}
        mixed = placed.withColumns(ends).where("first <> last").sortWithinPartitions("hash", "n", "at", "id")
        return near.union(self.verified(self.open_pairs(mixed).checkpoint(), sets))


def group_texts(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id), one row per input row.

    Two texts are linked if their sets of ``size``-word n-grams (white space splits words, ``A-Z``
    is lowered) have an intersection of ``percent`` of their union or more. ``component_id`` is the
    smallest id that links reach. A text with fewer words is one n-gram; null, empty and blank
    texts have an empty set and are linked with nothing. Ids are whole numbers; rows without one
    have no component. Other columns are left out.
    """
    shared_root(texts.sparkSession)
    rows = texts.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    join = NgramGroups(rows.where("id is not null"), size, percent)
    summaries = NgramGroups(rows, size, percent).summaries().checkpoint()
    first = summaries.where("n > 0 and id is not null").groupBy("set").agg(F.min("id").alias("first"))
    # a link found for any text of a set holds for all of them
    members = summaries.where("n > 0 and id is not null").join(first, "set").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected(join.links().union(members))
    return summaries.join(groups, "id", "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
