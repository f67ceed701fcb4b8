"""Rates for documents that bring a corpus to target shares of its domains.

A document may belong to several domains in part. A classifier learned from labelled documents
gives those parts, and each document gets a rate: how often it is expected in the mix. The rates
change as little as possible while the expected tokens of every domain match the targets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import lowered_words, sliced, type_of, whole_text
from loomstat.session import shared_root


def letter_shares(text: str) -> np.ndarray:
    """Square roots of the shares of each byte in the lowered text."""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8), minlength=256)
    return np.sqrt(counts / max(counts.sum(), 1))


def softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_domains(letters: list[list[float]], labels: list[int], domains: int, steps: int = 400, rate: float = 20.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a softmax regression of the domain on the letters of a text."""
    weights = np.zeros((257, domains))
    if letters:
        x = np.column_stack([np.array(letters), np.ones(len(letters))])
        y = np.eye(domains)[labels]
        for _ in range(steps):
            weights -= rate * (x.T @ (softmax(x @ weights) - y) / len(x) + decay * weights)
    return weights


def document_rates(
    texts: DataFrame,
    targets: Mapping[str, float],
    domain: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_rate: float = 0.0,
    labelled: int = 4000,
    steps: int = 50,
    tolerance: float = 1e-3,
) -> DataFrame:
    """(row, id, n_tokens, memberships, rate, copies), one row per input row.

    ``targets`` has the share of tokens wanted of each domain; ``domain`` names the domain of the
    labelled rows, of which at most ``labelled`` are learned from. Tokens are words. The mix is as
    large as the corpus, or as large as it must be if every rate is at least ``least_rate``.
    ``copies`` rounds the rate up or down by a hash of the id, so that its mean is the rate. Null
    and empty texts have no tokens. A domain without any tokens can't be reached and is left as
    it is.
    """
    spark = texts.sparkSession
    shared_root(spark)
    names, wanted = list(targets), np.array(list(targets.values())) / sum(targets.values())
    known = texts.select(domain.alias("domain"), whole_text(text_column).alias("text"), F.xxhash64(id_column).alias("order"))
    known = known.where(F.col("domain").isin(names) & (F.col("text") != ""))
    last = known.select("order").orderBy("order").limit(labelled).agg(F.max("order")).first()[0]

    def lettered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [letter_shares(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(found, pa.list_(pa.float64()))], ["domain", "letters"])

    sample = known.where(F.col("order") <= last).select("domain", "text").mapInArrow(lettered, "domain string, letters array<double>").limit(labelled).collect()
    weights = fit_domains([row.letters for row in sample], [names.index(row.domain) for row in sample], len(names))

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = batch.column("text").to_pylist()
            if found:
                parts = softmax(np.column_stack([np.stack([letter_shares(text) for text in found]), np.ones(len(found))]) @ weights)
                counts = pa.array([len(lowered_words(text)) for text in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), counts, pa.array(list(parts), pa.list_(pa.float64()))], ["row", "id", "n_tokens", "memberships"])

    rows = texts.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    table = rows.mapInArrow(described, f"row long, id {type_of(texts, id_column)}, n_tokens long, memberships array<double>").checkpoint()
    part = [F.col("memberships")[i] for i in range(len(names))]

    def sums(rate: Column, free: Column) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each domain at these rates, and how they move with the rates still free."""
        at = [F.sum(F.col("n_tokens") * rate * x) for x in part]
        moves = [F.sum(F.when(free, F.col("n_tokens") * x * y).otherwise(0.0)) for x in part for y in part]
        found = np.array([value or 0.0 for value in table.agg(*at, *moves).first()])
        return found[: len(part)], found[len(part) :].reshape(len(part), -1)

    rate = F.lit(1.0)
    now, moves = sums(rate, F.lit(True))
    # with a little room above the least rates, or documents of mixed membership could not be served
    goal = wanted * max(now.sum(), 1.02 * least_rate * max([n / share for n, share in zip(now, wanted) if share > 0], default=0))
    taken: list[np.ndarray] = []
    for _ in range(steps):
        if np.abs(now - goal).sum() <= tolerance * max(goal.sum(), 1):
            break
        # a gradient step, scaled so that it would meet the goal if no rate hit its bound
        taken.append(np.linalg.pinv(moves, rcond=1e-9, hermitian=True) @ (now - goal))
        rate = F.aggregate(
            F.array([F.array([F.lit(float(x)) for x in step]) for step in taken]),
            F.lit(1.0),
            lambda value, step: F.greatest(F.lit(float(least_rate)), value - sum(x * F.get(step, i) for i, x in enumerate(part))),
        )
        now, moves = sums(rate, rate > least_rate)
    chance = F.pmod(F.xxhash64(id_column, F.lit("copies")), 1_000_000) / 1e6
    return table.select("row", F.col("id").alias(id_column), "n_tokens", "memberships", rate.alias("rate")).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
