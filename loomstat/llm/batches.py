"""Arrow record batches of texts, and the words and lines inside them.

White space here means the six characters ``\\x20`` and ``\\x09``-``\\x0D``: exactly what
``bytes.split()`` and ``bytes.strip()`` use. ``bytes.lower()`` changes only ``A-Z``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def type_of(frame: DataFrame, column: str) -> str:
    """The SQL name of a column's type, for the schema of a mapped frame."""
    return frame.schema[column].dataType.simpleString()


def whole_text(column: str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


#: What this Python worker keeps from one task to the next: its owner, key and value.
kept: list[Any] = []


def keep_in_worker(owner: str, key: Hashable, make: Callable[[], Any]) -> Any:
    """One value that outlives a task. It makes room when another key or operator needs the worker."""
    if kept[:2] != [owner, key]:
        make_room()
        kept[:] = [owner, key, make()]
    return kept[2]


def make_room(owner: str = "") -> None:
    """Drop what another operator has kept, and give freed memory back to the system.

    Workers live on from stage to stage, and so would the memory that their tasks have freed.
    """
    if kept and kept[0] != owner:
        kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 8 << 20, owner: str = "") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes, one row at least.

    Memory then follows the longest text, not the number of rows that Spark puts in a batch.
    ``owner`` names the operator whose kept value the task goes on to use.
    """
    make_room(owner)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // most
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows] if batch.num_rows else [0]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def lowered_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8, with ``A-Z`` in lower case."""
    return text.encode("utf-8", "replace").lower().split()


class WordHashes(dict):
    """64-bit hashes of words, kept while a worker lives and emptied when ``limit`` is reached."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
