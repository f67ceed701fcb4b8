"""Log-probabilities of texts under a backoff n-gram model learned from the corpus.

The model holds every n-gram that occurs ``least`` times or more in training, at any corpus size.
Its probabilities are interpolated: an n-gram's discounted share of its context, plus what the
discounts leave times the probability under a context that is one word shorter. The last resort
are add-one unigrams.

As an automaton, contexts are states, n-grams are arcs, and a state without an arc for a word
fails over to the next shorter context, at a cost. Each text is read once from left to right.

The n-grams stay distributed, in parts by hash. Texts are read in groups of a bounded size: a group
asks each part for the n-grams that it has, and builds its pieces of the automaton from the answers.
Hashes and counts travel as packed arrays, one row for each part and group. A share of the groups has
its turn at a time, and what it sent is deleted before the next one starts.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.batches import make_room, sliced, type_of, whole_text
from loomstat.session import fresh_folder

#: The token behind the last word of a text. It is also what stands before the first word. No text in UTF-8 has this byte.
END = b" \xff "
DISCOUNT = 0.75
#: Bytes of text whose n-grams one task adds up, and that one group of texts holds.
PART_BYTES, GROUP_BYTES = 24 << 20, 8 << 20
#: Words for which the arcs are laid out at once.
PIECE_WORDS = 500_000
#: Texts are scored in so many turns. Only one turn's texts, questions and answers are on disk at a time.
TURNS = 3
#: Bytes of text that are hashed at once, one text at least.
HASHED_BYTES = 1 << 16
OWNER = "language model"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Each query inside removes its shuffle files when it ends, as its result is stored."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of n-grams, from those of all but their last and all but their first word."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def byte_values() -> np.ndarray:
    """A fixed random value for each byte, 0 for white space."""
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[list(b" \t\n\v\f\r")] = 0
    return values


BYTE_VALUES = byte_values()
#: An odd factor and its inverse in 64-bit arithmetic.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)), dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text that begins with one: sums of its bytes' values times powers of a
    factor, made independent of where the word stands."""
    values = BYTE_VALUES[np.frombuffer(text, np.uint8)]
    inside = values > 0
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    values *= powers(FACTOR, len(values))
    sums = np.add.reduceat(values, starts) * powers(INVERSE, len(values))[starts]
    return joined(sums, sums >> np.uint64(32))


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an END before, between and behind them, and the
    number of words of each text with its END. ``A-Z`` count as lower case."""
    end, found, waiting, size = word_hashes(END), [], [], 0
    for text in texts:
        waiting += [text.encode("utf-8", "replace").lower(), END]
        size += len(waiting[-2])
        if size >= HASHED_BYTES:
            found.append(word_hashes(b"".join(waiting)))
            waiting, size = [], 0
    if waiting:
        found.append(word_hashes(b"".join(waiting)))
    words = np.concatenate([end, *found])
    return words, np.diff(np.flatnonzero(words == end))


def leading_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a bit table does not rule out."""
    at = leading_bits(hashes, len(table).bit_length() + 2)
    return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def ngrams_of(words: np.ndarray, end: np.uint64, order: int, tables: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 1 to ``order``: hashes by first word of contexts and n-grams, and where
    an n-gram within one text starts whose parts the bit tables do not rule out."""
    yield words, words, np.arange(1, len(words))
    keys, fit = words, may_hold(tables[0], words) if tables else None
    for length in range(2, order + 1):
        contexts, keys, fit = keys, joined(keys[:-1], keys[1:]), fit[:-1] & fit[1:]
        if length > 2:
            fit &= words[1 : len(fit) + 1] != end
        if length <= len(tables):
            at = np.flatnonzero(fit)
            fit[at] = may_hold(tables[length - 1], keys[at])
        yield contexts, keys, np.flatnonzero(fit)


def starts_of_runs(ordered: np.ndarray) -> np.ndarray:
    """Where each different value starts in sorted ones."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def cuts(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Where each part begins and ends in sorted keys."""
    parts = leading_bits(keys, bits)
    starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        yield int(parts[start]), slice(start, stop)


def planes(values: np.ndarray) -> bytes:
    """Values of eight bytes, first bytes first, so that small ones compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def of_planes(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


def steps(keys: np.ndarray) -> bytes:
    """Sorted keys as the differences between them, which are smaller."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def of_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(of_planes(packed, np.uint64), dtype=np.uint64)


def all_of(column: pa.ChunkedArray, unpack: Callable[[bytes], np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *map(unpack, column.to_pylist())])


def unpacked(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def count_ngrams(texts: DataFrame, length: int, bits: int, tables: list[Broadcast], least: int) -> DataFrame:
    """The n-grams of ``length`` words that occur ``least`` times or more, in ``2 ** bits`` parts.

    A row holds ``keys`` of one part, with their counts ``n`` and the sum of these, or with what
    longer n-grams take from the counts of these keys as contexts (``taken``). ``tables`` has the
    shorter n-grams that are as frequent.
    """
    dealt_schema = pa.schema({"part": pa.int32(), "keys": pa.binary(), "contexts": pa.binary(), "n": pa.binary()})
    model_schema = pa.schema({"part": pa.int32(), "keys": pa.binary(), "n": pa.binary(), "total": pa.int64(), "taken": pa.binary()})

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, most=16 << 20, owner=OWNER):
            words, _ = hashed_words(batch.column("text").to_pylist())
            *_, (contexts, keys, at) = ngrams_of(words, words[0], length, [table.value for table in tables])
            at = at[np.argsort(keys[at])]
            starts = starts_of_runs(keys[at])
            first, n = at[starts], np.diff(starts, append=len(at))
            keys, contexts = keys[first], contexts[first] if length > 1 else keys[:0]
            columns = {"keys": keys, "contexts": contexts, "n": n.astype(np.uint32)}
            yield pa.RecordBatch.from_pylist([{"part": part} | {name: column[cut].tobytes() for name, column in columns.items()} for part, cut in cuts(keys, bits)], dealt_schema)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(OWNER)
        found = [[unpacked(batch.column(name), kind) for name, kind in (("keys", np.uint64), ("contexts", np.uint64), ("n", np.uint32))] for batch in batches]
        if not found:
            return
        keys, contexts, n = map(np.concatenate, zip(*found))
        order = np.argsort(keys)
        starts = starts_of_runs(keys[order])
        first, n = order[starts], np.add.reduceat(n[order], starts, dtype=np.int64)
        keys = keys[first]
        fit = n >= (least if length > 1 else 1)
        keys, first, n = keys[fit], first[fit], n[fit]
        rows = [{"part": part, "keys": steps(keys[cut]), "n": planes(n[cut]), "total": int(n[cut].sum())} for part, cut in cuts(keys, bits)]
        if length > 1:
            contexts, at = np.unique(contexts[first], return_inverse=True)
            taken = np.bincount(at, n - DISCOUNT, len(contexts))
            rows += [{"part": part, "keys": steps(contexts[cut]), "taken": planes(taken[cut])} for part, cut in cuts(contexts, bits)]
        yield pa.RecordBatch.from_pylist(rows, model_schema)

    dealt = texts.select("text").mapInArrow(counted, "part int, keys binary, contexts binary, n binary").repartitionById(1 << bits, "part")
    return dealt.mapInArrow(summed, "part int, keys binary, n binary, total long, taken binary")


def frequent_bits(found: DataFrame, bits: int, table_bits: int, least: int) -> Broadcast:
    """A table of ``2 ** table_bits`` bits that tells which hashes cannot be among the n-grams that
    occur ``least`` times. Each part fills its own section, so the driver gets the table once."""

    def sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys, n in zip(*(column.to_pylist() for column in batch.columns)):
                keys = of_steps(keys)[of_planes(n, np.int64) >= least]
                section = np.zeros(1 << (table_bits - bits), bool)
                section[leading_bits(keys, table_bits) - (part << (table_bits - bits))] = True
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "section": [np.packbits(section, bitorder="little").tobytes()]})

    table = np.zeros(1 << (table_bits - 3), np.uint8)
    for row in found.where("n is not null").select("part", "keys", "n").mapInArrow(sections, "part int, section binary").toLocalIterator():
        section = np.frombuffer(row.section, np.uint8)
        table[row.part * len(section) : (row.part + 1) * len(section)] |= section
    return found.sparkSession.sparkContext.broadcast(table)


class Automaton:
    """The states and arcs that some texts can reach.

    A state is the row of its context in ``n`` and ``taken``. The row behind the last one stands
    for no context; every word has an arc from there.
    """

    def __init__(self, rows: list[np.ndarray], n: np.ndarray, taken: np.ndarray, space: int):
        """``rows`` has the row of the n-gram of each length that ends at each word, -1 for none.
        ``space`` is what add-one unigrams divide by."""
        self.words, self.root = rows[0], len(n)
        left = np.append(1 - taken / np.maximum(n, 1), 1.0)
        chance = (n[self.words] + 1) / space
        # the longest context that ends at each word, and the next shorter one
        state = np.where(left[self.words] < 1, self.words, self.root)
        arcs = [(np.arange(len(self.words)), np.full(len(self.words), self.root), state.copy(), np.log10(chance))]
        fails = np.full(self.root + 1, self.root)
        for shorter, longer in zip(rows, rows[1:]):
            ends = np.flatnonzero(longer >= 0)
            ends = ends[n[longer[ends]] > 0]
            found, context = longer[ends], shorter[ends - 1]
            chance[ends] = (n[found] - DISCOUNT) / n[context] + left[context] * chance[ends]
            more = left[found] < 1
            fails[found[more]] = state[ends[more]]
            state[ends[more]] = found[more]
            arcs.append((ends, context, state[ends], np.log10(chance[ends])))
        # what it costs each state to fail over until no context is left
        own = self.costs = np.log10(left)
        below = fails
        for _ in rows[1:]:
            self.costs, below = self.costs + own[below], fails[below]
        self.arcs, self.fails, self.state = arcs, array("q", fails.tobytes()), int(state[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Go on from the last state through the words from ``start`` to ``stop``: the log10
        probability of each."""
        # the arcs that each word has, by the length of their n-grams: where they start and end
        shape = (len(self.arcs), len(self.words[start:stop]))
        sources, targets, chances = np.full(shape, -1), np.zeros(shape, np.int64), np.zeros(shape)
        for length, (ends, context, state, chance) in enumerate(self.arcs):
            piece = slice(*np.searchsorted(ends, [start, stop]))
            at = ends[piece] - start
            sources[length, at], targets[length, at], chances[length, at] = context[piece], state[piece], chance[piece]
        fails, state, leads_to = self.fails, self.state, targets.tolist()
        followed = bytearray()
        for place, open_from in enumerate(zip(*sources.tolist())):
            while state not in open_from:
                state = fails[state]
            length = open_from.index(state)
            state = leads_to[length][place]
            followed.append(length)
        arcs = np.frombuffer(followed, np.uint8), np.arange(len(followed))
        # what failing over cost: from the state before each word to the one where its arc starts
        before = np.append(self.state, targets[arcs])
        self.state = state
        return self.costs[before[:-1]] - self.costs[sources[arcs]] + chances[arcs]


def score_texts(texts: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", order: int = 3, least: int = 2, piece_words: int = PIECE_WORDS) -> DataFrame:
    """Scores of all texts under a model of those that are not ``held_out``, one row per input row.

    Columns: id, held_out, n_tokens (words and one END), n_known (seen in training), train_tokens,
    base_score (log10 under add-one unigrams) and score (log10 under the backoff model, whose last
    resort are the same unigrams). Null and empty texts consist of END alone. A null ``held_out``
    counts as false. Repeated rows are scored each. Without training texts every word is equally unlikely.
    """
    spark = texts.sparkSession
    folder = fresh_folder(spark, "language-model")
    rows = texts.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text(text_column).alias("text"))
    training = rows.where(~F.col("held_out"))
    n_bytes = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(1))).first()[0]
    tasks = spark.sparkContext.defaultParallelism
    bits = (n_bytes // PART_BYTES + tasks - 1).bit_length()
    table_bits = max(bits + 3, min(max(n_bytes.bit_length() - 3, 20), 29))
    model, tables = [], []
    with shuffles_dropped(spark):
        for length in range(1, order + 1):
            counts = count_ngrams(training, length, bits, tables, least)
            counts.write.option("compression", "zstd").parquet(f"{folder}/{length}")
            model.append(spark.read.schema(counts.schema).parquet(f"{folder}/{length}"))
            tables.append(frequent_bits(model[-1], bits, table_bits, least))
    sums = model[0].agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum(F.octet_length("keys")), F.lit(0)).alias("size")).first()
    space = sums.total + sums.size // 8 + 1
    groups = n_bytes // GROUP_BYTES + tasks
    rows = rows.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(groups)))

    def ngrams_asked(texts: pa.Table) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Sizes of a group's texts, and the n-grams of each length with the places of their last words."""
        words, sizes = hashed_words(texts["text"].to_pylist())
        found = ngrams_of(words, words[0], order, [table.value for table in tables])
        return sizes, [(words, np.arange(len(words))) if length == 1 else (keys[at], at + length - 1) for length, (_, keys, at) in enumerate(found, 1)]

    def asked(texts: pa.Table) -> pa.Table:
        make_room(OWNER)
        keys = np.sort(np.concatenate([keys for keys, _ in ngrams_asked(texts)[1]]))
        keys = keys[starts_of_runs(keys)]
        found = list(cuts(keys, bits))
        columns = [pa.array([part for part, _ in found], pa.int32()), pa.array([texts["group"][0].as_py()] * len(found), pa.int64()), pa.array([steps(keys[cut]) for _, cut in found], pa.binary())]
        return pa.Table.from_arrays(columns, ["part", "group", "keys"])

    def answered(part: tuple[pa.Scalar, ...], asked: pa.Table, model: pa.Table) -> pa.Table:
        """Counts in the order of the keys asked for, 0 for those that the model has not."""
        make_room(OWNER)
        own, contexts = model.filter(model["n"].is_valid()), model.filter(model["taken"].is_valid())
        keys, n = all_of(own["keys"], of_steps, np.uint64), all_of(own["n"], lambda packed: of_planes(packed, np.int64), np.int64)
        sort = np.argsort(keys)
        keys, n = keys[sort], np.append(n[sort], 0)
        shares = all_of(contexts["taken"], lambda packed: of_planes(packed, float), float)
        taken = np.bincount(np.searchsorted(keys, all_of(contexts["keys"], of_steps, np.uint64)), shares, len(n)).astype(float)
        answers = []
        for wanted in map(of_steps, asked["keys"].to_pylist()):
            at = np.searchsorted(keys, wanted)
            at[np.append(keys, np.uint64(0))[at] != wanted] = len(keys)
            answers.append((planes(n[at]), planes(taken[at])))
        columns = [pa.array([row[i] for row in answers], pa.binary()) for i in range(2)]
        return pa.Table.from_arrays([asked["group"], pa.array([part[0].as_py()] * len(answers), pa.int32()), *columns], ["group", "part", "n", "taken"])

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        make_room(OWNER)
        sizes, found = ngrams_asked(texts)
        keys, rows = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
        n, taken, places = np.zeros(len(keys), np.int64), np.zeros(len(keys)), dict(cuts(keys, bits))
        for part, *packed in zip(*(answers[name].to_pylist() for name in ("part", "n", "taken"))):
            n[places[part]], taken[places[part]] = of_planes(packed[0], np.int64), of_planes(packed[1], float)
        levels = []
        for _, ends in found:
            levels.append(np.full(len(found[0][1]), -1))
            levels[-1][ends], rows = rows[: len(ends)], rows[len(ends) :]
        automaton = Automaton(levels, n, taken, space)
        scores = np.concatenate([automaton.read(start, start + piece_words) for start in range(1, len(levels[0]), piece_words)])
        known = n[levels[0][1:]]
        starts = np.cumsum(sizes) - sizes
        columns = [sizes, *(np.add.reduceat(column, starts) for column in ((known > 0).astype(np.int64), np.log10((known + 1) / space), scores))]
        return pa.Table.from_arrays([texts["id"], texts["held_out"], *map(pa.array, columns)], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scores_schema = f"id {type_of(rows, 'id')}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    with shuffles_dropped(spark):
        for turn in range(TURNS):
            own = rows.where(F.col("group") % TURNS == turn)
            questions = own.groupBy("group").applyInArrow(asked, "part int, group long, keys binary")
            answers = questions.groupBy("part").cogroup(reduce(DataFrame.union, model).groupBy("part")).applyInArrow(answered, "group long, part int, n binary, taken binary")
            own.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(scored, scores_schema).write.parquet(f"{folder}/scores/{turn}")
    result = spark.read.schema(scores_schema).parquet(*[f"{folder}/scores/{turn}" for turn in range(TURNS)])
    return result.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(int(sums.total)).alias("train_tokens"), "base_score", "score")
