"""Token counts of whole texts with a SentencePiece model, without shuffling any pre-token.

A pre-token is a run of spaces and what follows it up to the next space. No piece of such a
model continues past a space, so the count of a text is the sum over its pre-tokens. Two
tables hold those lengths: the most frequent pre-tokens of the corpus, broadcast, and a cache
in each Python worker that is filled by encoding what the first table lacks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loomstat.llm.batches import keep_in_worker, sliced, type_of, whole_text

SPACE = "▁"  # how the model's pieces write a space
PRE_TOKEN = re.compile(r" ( *[^ ]+| *)")
#: Longer pre-tokens are encoded each time, so that both tables have a size bound in bytes.
LONGEST_KEPT = 64


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, each without the one space that the encoder puts before it."""
    if not text:
        return []
    text = text.replace(SPACE, " ")  # the model cannot tell the two apart
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return PRE_TOKEN.findall(" " + text)


class PieceCounts(dict):
    """Pieces by pre-token: the broadcast table, then what this worker has encoded itself."""

    def __init__(self, model: bytes, frequent: dict[str, int], limit: int = 500_000):
        super().__init__(frequent)
        self.encoder = SentencePieceProcessor(model_proto=model)
        self.frequent = frequent
        self.limit = limit + len(frequent)

    def __missing__(self, word: str) -> int:
        # a lone space between spaces is one piece, while the encoder gives nothing for an empty text
        count = len(self.encoder.encode(word)) if word else 1
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[word] = count
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


def worker_counts(tables: tuple[bytes, tuple[tuple[str, int], ...]]) -> PieceCounts:
    """Both tables of this Python worker, kept from one task to the next."""
    return keep_in_worker("pieces", tables, lambda: PieceCounts(tables[0], dict(tables[1])))


def read_model(path: str) -> bytes:
    """The model file, refused when a piece of it continues past a space."""
    with open(path, "rb") as file:
        model = file.read()
    encoder = SentencePieceProcessor(model_proto=model)
    for piece in map(encoder.id_to_piece, range(encoder.get_piece_size())):
        if SPACE in piece.lstrip(SPACE):
            raise ValueError(f"piece {piece!r} of {path} continues past a space")
    return model


def frequent_pre_tokens(texts: DataFrame, text_column: str = "text", size: int = 50_000) -> DataFrame:
    """The ``size`` most frequent pre-tokens over all texts, as (word, n).

    Each task sends on a summary of at most ``size`` entries, so the shuffle grows with the
    number of tasks and not with the pre-tokens. Counts can come out low for rare entries.
    """

    def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in sliced(batches):
            for text in batch.column("text").to_pylist():
                seen.update(pre_tokens(text))
            if len(seen) > 10 * size:
                seen = Counter(dict(seen.most_common(5 * size)))
        kept = [(word, n) for word, n in seen.most_common(size) if n > 1 and len(word) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())})

    found = texts.select(whole_text(text_column).alias("text")).mapInArrow(summaries, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)


def count_tokens(
    texts: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", frequent: int = 50_000
) -> DataFrame:
    """Tokens and UTF-8 bytes of every text: (id, n_bytes, n_tokens), one row per input row.

    No begin, end or other special token is added, and special strings inside a text are plain
    text. A null or empty text has no bytes and no tokens; repeated rows and null ids stay as
    they are; other columns are left out.
    """
    spark = texts.sparkSession
    model = read_model(model_path)
    encoder = PieceCounts(model, {})
    words = [row.word for row in frequent_pre_tokens(texts, text_column, frequent).collect()]
    table = spark.sparkContext.broadcast((model, tuple((word, encoder[word]) for word in words)))

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = worker_counts(table.value)
        for batch in sliced(batches, owner="pieces"):
            found = [lengths.of(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(found, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = whole_text(text_column)
    rows = texts.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(counts, f"id {type_of(texts, id_column)}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
