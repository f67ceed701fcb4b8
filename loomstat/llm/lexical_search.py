"""Ranked search of a corpus for many items at once, as dense matrix products.

One pass over the texts keeps, for each document, the terms that any item asks for. Then tiles of
documents are multiplied with tiles of items: a matrix of impacts by document and term with one of
weights by term and item. Each tile of items has a compact vocabulary of its own. All values are
whole numbers, and a product covers only as many terms as keep its sums below 2^53, where doubles
are exact. So scores are the same whatever the tiles, and ties are ties.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import sliced, whole_text
from loomstat.operators.counts import top_k_per_group
from loomstat.session import fresh_folder

#: Bytes outside terms become spaces, and A-Z lower case. Terms are digits, letters and all beyond ASCII.
TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
DOCUMENT_TILE, ITEM_TILE = 1024, 64
#: Items whose terms are held in memory at once. More items take more passes over the texts.
TERMS_HELD = 200_000
#: No impact of a term on a document is larger.
MOST_IMPACT = 10**6


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


def item_groups(items: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """The items with their distinct terms, in groups of about ``TERMS_HELD`` terms."""
    group, size = [], 0
    for item, text in items.toLocalIterator():
        group.append((item, set(terms(text))))
        size += len(group[-1][1])
        if size >= TERMS_HELD:
            yield group
            group, size = [], 0
    if group:
        yield group


def term_vectors(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, times) of every text: its length in terms, and those of the vocabulary."""
    table = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, most = table.value, len(table.value) + 1
        for batch in sliced(batches):
            found = [terms(text) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(words) for words in found], np.int64)
            known = np.fromiter((numbers.get(word, -1) for words in found for word in words), np.int64, sizes.sum())
            owner = np.repeat(np.arange(len(sizes)), sizes)[known >= 0]
            keys, times = np.unique(owner * most + known[known >= 0], return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(sizes) + 1) * most).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32))) for values in (keys % most, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), *lists], ["id", "n", "terms", "times"])

    return texts.mapInArrow(counted, "id long, n long, terms array<int>, times array<int>")


def document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    found = vectors.select("terms").mapInArrow(summed, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


class ItemTile:
    """Some items with their own compact vocabulary and a matrix of weights by term and item."""

    def __init__(self, first: int, items: list[list[int]], weights: np.ndarray):
        self.first = first
        self.terms = np.unique(np.array([term for item in items for term in item], np.int64))
        self.column = np.full(len(weights), -1, np.int32)
        self.column[self.terms] = np.arange(len(self.terms))
        self.weights = np.zeros((len(self.terms), len(items)))
        for place, item in enumerate(items):
            self.weights[self.column[item], place] = weights[item]
        # so many terms at once keep every sum below 2^53
        self.step = max(1, 2**53 // (MOST_IMPACT * max(1, int(weights.max(initial=0)))))

    def scores(self, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int) -> np.ndarray:
        """Scores by document and item, from impacts given by document and term."""
        column = self.column[terms]
        fit = column >= 0
        dense = np.zeros((documents, len(self.terms)))
        dense[owner[fit], column[fit]] = impacts[fit]
        total = np.zeros((documents, self.weights.shape[1]), np.int64)
        for start in range(0, len(self.terms), self.step):
            part = slice(start, start + self.step)
            total += (dense[:, part] @ self.weights[part]).astype(np.int64)
        return total


class Best:
    """The k highest scores of each item so far; of equal ones, those of the smallest documents."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.item, self.score, self.document = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(items, np.int64)  # what a document must score to be among them

    def add(self, first: int, scores: np.ndarray, documents: np.ndarray) -> None:
        row, place = np.nonzero(scores >= self.least[first : first + scores.shape[1]])
        if not len(row):
            return
        item = np.append(self.item, first + place)
        score, document = np.append(self.score, scores[row, place]), np.append(self.document, documents[row])
        order = np.lexsort((document, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.k]
        self.least[item[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.item, self.score, self.document = item[rank < self.k], score[kept], document[kept]


def best_documents(vectors: DataFrame, group: list[tuple[object, set[bytes]]], vocabulary: dict[bytes, int], k: int) -> DataFrame:
    """(item, document, score): the k best documents of each task for each item, by its place in the group."""
    sums = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    documents, total = sums
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in document_counts(vectors, len(vocabulary)).tolist()], np.int64)
    numbered = [[vocabulary[term] for term in sorted(found)] for _, found in group]
    tiles = [ItemTile(start, numbered[start : start + ITEM_TILE], weights) for start in range(0, len(group), ITEM_TILE)]
    table = vectors.sparkSession.sparkContext.broadcast(tiles)

    def ranked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(group), k)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENT_TILE):
                batch = whole.slice(start, DOCUMENT_TILE)
                found, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
                owner = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths())
                length = 50 + 50 * batch.column("n").to_numpy() * documents // total
                impacts = 10**9 * times // (1000 * times + 20 * length[owner])
                for tile in table.value:
                    best.add(tile.first, tile.scores(owner, found, impacts, batch.num_rows), batch.column("id").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (best.item, best.document, best.score)], ["item", "document", "score"])

    return vectors.where("id is not null and n > 0").mapInArrow(ranked, "item long, document long, score long")


def search(
    items: DataFrame, texts: DataFrame, k: int = 50, item_column: str = "item_id", id_column: str = "doc_id", item_text: str = "text", text_column: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring texts for each item: item, ``rank`` from 1, id and ``score``.

    Only scores above 0 count, and equal scores are ranked by ascending id. Ids are whole numbers.
    Null and empty texts match nothing; a text without an id counts in the statistics but is never
    returned. Repeated rows are documents of their own, and repeated items have a list each.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    items = items.select(F.col(item_column).alias("item"), whole_text(item_text).alias("text"))
    kind = items.schema["item"].dataType.simpleString()
    lists = [spark.createDataFrame([], f"{item_column} {kind}, rank int, {id_column} long, score long")]
    for group in item_groups(items):
        vocabulary = {term: number for number, term in enumerate(sorted(set().union(*(found for _, found in group))))}
        path = fresh_folder(spark, "term-vectors")
        term_vectors(rows, vocabulary).write.parquet(path)
        found = top_k_per_group(best_documents(spark.read.parquet(path), group, vocabulary, k), "item", k, ("document",), n="score")
        names = spark.createDataFrame([(place, item) for place, (item, _) in enumerate(group)], f"item long, name {kind}")
        lists.append(found.join(F.broadcast(names), "item").select(F.col("name").alias(item_column), "rank", F.col("document").alias(id_column), "score"))
    return reduce(DataFrame.union, lists)
