"""Byte-pair encoding and decoding of whole texts, however long.

A long text is halved until its pieces are short enough, the pieces are encoded side by side on
different executors, and neighbours are joined pairwise up to the whole text. Tokens near a cut
can be wrong, so a join encodes a window around it anew and widens it until its tokens agree
with those of both sides. The tokens of a text depend only on their near neighbours, so what
lies outside the places of agreement is right as it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from loomstat.llm.batches import keep_in_worker, sliced, type_of, whole_text

#: So many equal tokens in a row count as agreement.
AGREED = 6


class BpeEncoder:
    """A tokenizer with a bounded cache of the tokens of words.

    The cache serves tokenizers that drop white space: there a space is always a boundary. Any
    other tokenizer encodes whole pieces.
    """

    def __init__(self, definition: str, limit: int = 400_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = not self.tokenizer.encode(" \n ", add_special_tokens=False).ids
        self.words: dict[str, bytes] = {}
        self.limit = limit
        size = max(self.tokenizer.get_vocab().values()) + 1
        self.tokens = pa.array([self.tokenizer.id_to_token(token) or "" for token in range(size)], pa.string())

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers."""
        if not self.by_word:
            return self.encoded(text)
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            missing = list({word for word in words if word not in self.words})
            short = {word: np.array(found.ids, np.int32).tobytes() for word, found in zip(missing, self.tokenizer.encode_batch_fast(missing, add_special_tokens=False))}
            if len(self.words) + len(short) > self.limit:
                self.words.clear()
            found = b"".join([self.words.get(word) or short.get(word) or self.encoded(word) for word in words])
            self.words.update((word, ids) for word, ids in short.items() if len(word) <= 64)
            return found

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def window(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of token ids, special tokens included."""
        if self.tokenizer.decoder is None:  # then the tokens are joined by spaces
            return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")
        return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())


def worker_encoder(definition: str) -> BpeEncoder:
    """The encoder of this Python worker, kept with its cache from one task to the next.

    Spark already runs one worker per core, so the tokenizer's own threads would only compete.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return keep_in_worker("bpe", definition, lambda: BpeEncoder(definition))


def common(a: list, b: list) -> int:
    """How many items two lists share at their start."""
    return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def join_halves(left: tuple[str, np.ndarray], right: tuple[str, np.ndarray], encoder: BpeEncoder, reach: int = 128) -> tuple[str, np.ndarray]:
    """The text and tokens of two neighbouring pieces joined, each given as text and tokens."""
    text = left[0] + right[0]
    while True:
        before, after = left[0][-reach:], right[0][:reach]
        middle = encoder.window(before + after)
        near = list(zip(middle.ids, middle.offsets))
        # left: tokens that the window, its left part and the piece have alike
        start = drop = None
        if len(before) == len(left[0]):
            start, drop = 0, len(left[1])
        else:
            part = encoder.window(before)
            alike = common(near, list(zip(part.ids, part.offsets)))
            first = len(part.ids) - common(part.ids[::-1], left[1][-len(part.ids) :].tolist()[::-1])
            if alike - first >= AGREED:
                start = (first + alike) // 2
                drop = len(part.ids) - start
        end = skip = None
        if len(after) == len(right[0]):
            end, skip = len(near), len(right[1])
        else:
            part = encoder.window(after)
            shifted = [(token, (a + len(before), b + len(before))) for token, (a, b) in zip(part.ids, part.offsets)]
            first = len(part.ids) - common(near[::-1], shifted[::-1])
            alike = common(part.ids, right[1][: len(part.ids)].tolist())
            if alike - first >= AGREED:
                skip = (first + alike) // 2
                end = len(near) - (len(part.ids) - skip)
        if start is not None and end is not None and start <= end:
            inner = np.array(middle.ids[start:end], np.int32)
            return text, np.concatenate([left[1][: len(left[1]) - drop], inner, right[1][skip:]])
        reach *= 4


def join_tree(pieces: list[tuple[str, np.ndarray]], encoder: BpeEncoder) -> np.ndarray:
    """Tokens of a text from its encoded pieces, joined pairwise level by level."""
    while len(pieces) > 1:
        joined = [join_halves(a, b, encoder) for a, b in zip(pieces[::2], pieces[1::2])]
        pieces = joined + pieces[len(joined) * 2 :]
    return pieces[0][1]


def halves(text: str, most: int) -> list[str]:
    """The text cut in halves until no piece is longer than ``most``."""
    if len(text) <= most:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], most) + halves(text[middle:], most)


def token_lists(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.fromiter(accumulate((len(ids) // 4 for ids in encoded), initial=0), np.int32, len(encoded) + 1)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_texts(
    texts: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", piece_chars: int = 32_768
) -> DataFrame:
    """(id, ids, decoded) of every text: its token ids, and the text that they decode to.

    No special tokens are added; strings of special tokens inside a text become those tokens, as
    the tokenizer has it. Null and empty texts have no tokens and decode to the empty text.
    Repeated rows and null ids stay as they are; other columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        table = texts.sparkSession.sparkContext.broadcast(file.read())

    def encoder() -> BpeEncoder:
        return worker_encoder(table.value)

    def result(ids: pa.Array, encoded: list[bytes]) -> pa.RecordBatch:
        lists = token_lists(encoded)
        return pa.RecordBatch.from_arrays([ids, lists, encoder().decode(lists)], ["id", "ids", "decoded"])

    def encode_short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, owner="bpe"):
            yield result(batch.column("id"), [encoder().encode(text) for text in batch.column("text").to_pylist()])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, owner="bpe"):
            for row, text in enumerate(batch.column("text").to_pylist()):
                pieces = halves(text, piece_chars)
                same = pa.array([row] * len(pieces), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(same), batch.column("text_hash").take(same), pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.string())],
                    ["id", "text_hash", "piece", "text"],
                )

    def encode_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, owner="bpe"):
            yield batch.append_column("tokens", pa.array([encoder().encode(text) for text in batch.column("text").to_pylist()], pa.binary()))

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        copies = int((pieces.piece == 0).sum())  # equal rows have equal pieces
        pieces = pieces.drop_duplicates("piece").sort_values("piece")
        parts = [(text, np.frombuffer(tokens, np.int32)) for text, tokens in zip(pieces.text, pieces.tokens)]
        ids = join_tree(parts, encoder())
        decoded = encoder().decode(token_lists([ids.tobytes()]))[0].as_py()
        return pd.DataFrame({"id": [pieces.id.iloc[0]] * copies, "ids": [ids] * copies, "decoded": [decoded] * copies})

    kind = type_of(texts, id_column)
    rows = texts.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    long = F.length("text") > piece_chars
    done = f"id {kind}, ids array<int>, decoded string"
    short_texts = rows.where(~long).mapInArrow(encode_short, done)
    pieces = rows.where(long).withColumn("text_hash", F.xxhash64("text")).mapInArrow(cut, f"id {kind}, text_hash long, piece int, text string")
    encoded = pieces.repartition("id", "text_hash", "piece").mapInArrow(encode_pieces, f"id {kind}, text_hash long, piece int, text string, tokens binary")
    return short_texts.unionByName(encoded.groupBy("id", "text_hash").applyInPandas(join, done)).withColumnRenamed("id", id_column)
