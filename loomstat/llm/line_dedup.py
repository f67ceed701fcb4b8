"""Removal of long lines that many documents share.

Line hashes are range-partitioned together with their document and sorted by hash, document and
position, so a very common line spreads over as many partitions as it needs. Each partition is
then read once in order. Only the lines at partition edges need more than that one reading; two
summary rows per partition settle those. The result is one compressed bitmap per document that
says which of its lines stay; texts are touched only when a bitmap is applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import sliced, type_of, whole_text
from loomstat.session import shared_root

WHITE = " \t\n\x0b\x0c\r"


def line_hash(line: str, min_chars: int) -> int | None:
    """Hash of a line's key (white space stripped, ``A-Z`` lowered); None for a short key."""
    key = line.strip(WHITE)
    if len(key) < min_chars:
        return None
    value = xxhash.xxh3_64_intdigest(key.encode("utf-8", "replace").lower())
    return value - (1 << 63)


def long_lines(texts: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """(hash, id, text_hash, line) of every line whose key has ``min_chars`` code points."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, rows, numbers = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for number, line in enumerate(text.split("\n")):
                    if len(line) >= min_chars and (value := line_hash(line, min_chars)) is not None:
                        hashes.append(value)
                        rows.append(row)
                        numbers.append(number)
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.int64()), batch.column("id").take(taken), batch.column("text_hash").take(taken), pa.array(numbers, pa.int32())],
                ["hash", "id", "text_hash", "line"],
            )

    text = whole_text(text_column)
    rows = texts.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(lines, f"hash long, id {type_of(texts, id_column)}, text_hash long, line int")


def ordered_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def edge_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the first and last hash of a partition: its number of documents and the largest id."""
    found: list[list] = []
    last = None
    for value, document, _, _ in ordered_rows(batches):
        if not found or found[-1][0] != value:
            if len(found) > 1:
                found.pop()
            found.append([value, 0, document])
            last = None
        if document != last:
            found[-1][1] += 1
            last = document
    if found:
        values, counts, largest = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()), pa.array(counts, pa.int64()), pa.array(largest)], ["hash", "documents", "largest"])


def surplus_lines(ordered: DataFrame, min_documents: int) -> DataFrame:
    """(id, text_hash, line) of the lines to drop. Each hash starts with its largest document."""
    id_type = type_of(ordered, "id")
    edges: dict[int, tuple[int, object]] = {}
    for row in ordered.mapInArrow(edge_lines, f"hash long, documents long, largest {id_type}").collect():
        count, largest = edges.get(row.hash, (0, row.largest))
        edges[row.hash] = count + row.documents, max(largest, row.largest)

    def surplus(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, largest, last, count, waiting = None, None, None, 0, []
        for value, document, text_hash, line in rows:
            if value != current:
                current, last, waiting = value, None, []
                count, largest = edges.get(value, (0, document))
            if value not in edges and document != last:
                count, last = count + 1, document
            if document != largest:
                waiting.append((document, text_hash, line))
            if count >= min_documents:  # before that, only the lines of a few documents wait
                yield from waiting
                waiting = []

    def dropped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first := next(batches, None)) is None:
            return
        fields = [first.schema.field(name) for name in ("id", "text_hash", "line")]
        found = surplus(ordered_rows(chain([first], batches)))
        while part := list(islice(found, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), fields)], schema=pa.schema(fields))

    return ordered.mapInArrow(dropped, f"id {id_type}, text_hash long, line int")


def packed(lines: list[int]) -> bytes:
    """A keep bitmap up to the last dropped line: a clear bit drops its line. Sorted input."""
    keep = np.ones((lines[-1] // 8 + 1) * 8, bool)
    keep[lines] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(lines: list[str], bitmap: bytes) -> list[str]:
    """The lines that a bitmap keeps; lines behind its end stay."""
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return [line for number, line in enumerate(lines) if number >= len(keep) or keep[number]]


def keep_bitmaps(
    texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """(id, text_hash, keep) for every document that loses a line.

    A line's key is the line without white space at both ends and with ``A-Z`` lowered. Keys of
    at least ``min_chars`` code points in at least ``min_documents`` documents lose all lines
    except those in the document with the largest id. Rows without an id take no part; rows that
    repeat an id count as one document. The frames between the steps are checkpoints, so that a
    lost executor costs no second pass and both readings see the same partitions.
    """
    shared_root(texts.sparkSession)
    lines = long_lines(texts, id_column, text_column, min_chars).checkpoint()
    ordered = lines.repartitionByRange("hash", F.desc("id")).sortWithinPartitions("hash", F.desc("id"), F.desc("text_hash"), "line").checkpoint()
    surplus = surplus_lines(ordered, min_documents)

    def bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first := next(batches, None)) is None:
            return
        id_kind = first.schema.field("id").type
        documents = groupby(ordered_rows(chain([first], batches)), key=lambda row: row[:2])
        found = ((*document, packed([row[2] for row in rows])) for document, rows in documents)
        while part := list(islice(found, 10_000)):
            ids, hashes, maps = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_kind), pa.array(hashes, pa.int64()), pa.array(maps, pa.binary())], ["id", "text_hash", "keep"])

    by_document = surplus.repartition("id", "text_hash").sortWithinPartitions("id", "text_hash", "line")
    return by_document.mapInArrow(bitmaps, f"id {type_of(texts, id_column)}, text_hash long, keep binary")


def apply_bitmaps(texts: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input rows with only their kept lines, plus n_lines (before) and n_dropped.

    A null text becomes the empty text with one line. Input columns called n_lines or n_dropped
    are replaced; all others pass through.
    """
    others = [name for name in texts.columns if name not in (text_column, "n_lines", "n_dropped")]
    text = whole_text(text_column)
    rows = texts.select(F.struct(*others).alias("others"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    # each bitmap is small: the hash side of the join is theirs, so that no text is sorted
    same = (F.col("others")[id_column] == F.col("id")) & (rows.text_hash == bitmaps.text_hash)
    joined = rows.join(bitmaps.hint("shuffle_hash"), same, "left").select("others", "text", "keep")

    def shortened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts_out, counts, dropped = [], [], []
            for text, bitmap in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
                before = text.count("\n") + 1
                after = before
                if bitmap is not None:
                    kept = kept_lines(text.split("\n"), bitmap)
                    text, after = "\n".join(kept), len(kept)
                texts_out.append(text)
                counts.append(before)
                dropped.append(before - after)
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), pa.array(texts_out, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                ["others", "text", "n_lines", "n_dropped"],
            )

    done = joined.mapInArrow(shortened, f"others {type_of(rows, 'others')}, text string, n_lines long, n_dropped long")
    columns = [F.col("text").alias(name) if name == text_column else F.col("others")[name].alias(name) for name in texts.columns if name in (*others, text_column)]
    return done.select(*columns, "n_lines", "n_dropped")


def drop_repeated_lines(
    texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """``apply_bitmaps`` of the ``keep_bitmaps`` of the same texts."""
    bitmaps = keep_bitmaps(texts, id_column, text_column, min_chars, min_documents)
    return apply_bitmaps(texts, bitmaps, id_column, text_column)
