"""Near-duplicate vectors by an exact range join in a metric space.

Angles between vectors obey the triangle inequality. Each vector belongs to the cell of its
nearest pivot, and is also sent to every other cell that may hold a vector within the search
radius. Cells are then joined independently, in blocks of bounded size, so a cell with very many
vectors is shared out between tasks. A block reports counts and a spanning set of links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.components import connected
from loomstat.session import shared_root


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very small and large values."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def stacked(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack([np.asarray(vector) for vector in (column.to_pylist() if isinstance(column, pa.Array) else column)])


def block_links(own: np.ndarray, other: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each own vector, and the smallest id that each side reaches within the block."""
    links = (linked * copies).sum(axis=1)
    mine, theirs, far = own.copy(), other.copy(), np.iinfo(np.int64).max
    while True:
        new_mine = np.minimum(mine, np.where(linked, theirs, far).min(axis=1))
        new_theirs = np.minimum(theirs, np.where(linked, new_mine[:, None], far).min(axis=0))
        if (new_mine == mine).all() and (new_theirs == theirs).all():
            return links, mine, theirs
        mine, theirs = new_mine, new_theirs


def link_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block: int = 2048,
    most_pivots: int = 1000,
) -> DataFrame:
    """(id, n_links, component_id, kept), one row per vector.

    Vectors of one label and length are linked if their cosine is ``least_cosine`` or more.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest id that links
    reach, and the vector with that id is kept. A vector without a label, and one that is null,
    empty, zero or has a null or non-finite component, is linked with nothing. Ids are whole
    numbers and not null. Other columns are left out.
    """
    shared_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).alias("vector"))
    sound = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    valid = F.coalesce(F.col("label").isNotNull() & F.forall("vector", sound) & F.exists("vector", lambda x: x != 0), F.lit(False))
    # equal vectors are compared once
    single = rows.where(valid).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    single = single.withColumn("label", F.concat(F.size("vector"), F.lit(":"), "label")).checkpoint()

    every = max(block, single.count() // most_pivots)
    picked = single.where(F.xxhash64("id") % every == 0).limit(2 * most_pivots).collect()
    pivots = {label: unit(np.array([row.vector for row in picked if row.label == label])) for label in {row.label for row in picked}}
    reach = 2 * acos(least_cosine) + 1e-6

    def celled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once in its own cell and once as a candidate in every cell in reach."""
        for batch in batches:
            taken, cells, own = [], [], []
            for row, (label, vector) in enumerate(zip(batch.column("label").to_pylist(), batch.column("vector").to_pylist())):
                near = [0]
                home = 0
                if label in pivots:
                    angles = np.arccos(np.clip(pivots[label] @ unit(np.array([vector]))[0], -1, 1))
                    home = int(angles.argmin())
                    near = np.flatnonzero(angles <= angles[home] + reach).tolist()
                taken += [row] * (len(near) + 1)
                cells += [home, *near]
                own += [True] + [False] * len(near)
            rows = batch.take(pa.array(taken, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells, pa.int32()), pa.array(own, pa.bool_())], [*rows.schema.names, "cell", "own"])

    kind = single.schema["vector"].dataType.simpleString()
    columns = single.select("label", "vector", "id", "copies")
    cells = columns.mapInArrow(celled, f"label string, vector {kind}, id long, copies long, cell int, own boolean")
    blocks = lambda own: F.greatest(F.ceil(F.sum((F.col("own") == own).cast("long")) / block), F.lit(1)).cast("int")
    sizes = cells.groupBy("label", "cell").agg(blocks(True).alias("across"), blocks(False).alias("down"))
    spread = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    everywhere = lambda n: F.sequence(F.lit(0), n - 1)
    dealt = cells.join(sizes, ["label", "cell"])
    dealt = dealt.withColumn("i", F.explode(F.when(F.col("own"), F.array(spread(F.col("across")))).otherwise(everywhere(F.col("across")))))
    dealt = dealt.withColumn("j", F.explode(F.when(F.col("own"), everywhere(F.col("down"))).otherwise(F.array(spread(F.col("down"))))))

    def joined(members: pd.DataFrame) -> pd.DataFrame:
        mine, theirs = members[members.own], members[~members.own]
        if mine.empty or theirs.empty:
            return pd.DataFrame({"id": [], "links": [], "least": []}).astype("int64")
        linked = unit(stacked(mine.vector)) @ unit(stacked(theirs.vector)).T >= least_cosine
        a, b = mine.id.to_numpy(np.int64), theirs.id.to_numpy(np.int64)
        linked &= a[:, None] != b[None, :]
        links, near, far = block_links(a, b, theirs.copies.to_numpy(np.int64), linked)
        found = pd.DataFrame({"id": np.concatenate([a, b]), "links": np.concatenate([links, np.zeros(len(b), np.int64)]), "least": np.concatenate([near, far])})
        return found[(found.links > 0) | (found.id != found.least)]

    found = dealt.groupBy("label", "cell", "i", "j").applyInPandas(joined, "id long, links long, least long").checkpoint()
    groups = connected(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = single.join(totals, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    keyed = rows.withColumn("label", F.when(valid, F.concat(F.size("vector"), F.lit(":"), "label")))
    done = keyed.join(known, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return done.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
