"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.session import shared_root


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id; a component is named by its smallest id.

    ``links`` has two number columns, a and b. Every round hangs each node on the smallest node
    that it can see, first its larger neighbours and then its smaller ones, until nothing moves.
    Nulls and links of a node with itself are left out.
    """
    shared_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a is not null and b is not null and high <> low").distinct().checkpoint()
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("low"))
        hung = both.join(least, "node").where("next > node and next <> low").select(F.col("next").alias("high"), "low").distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        joined = hung.join(least, "high")
        edges = joined.select("high", F.col("least").alias("low")).union(joined.where("low <> least").select("low", "least")).distinct().checkpoint()
    roots = edges.select("low", F.col("low").alias("component"))
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots).distinct()
