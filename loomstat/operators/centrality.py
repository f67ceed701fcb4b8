"""How central each node of a weighted network is: where a random walker spends its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loomstat.session import fresh_folder

FOLLOW = 0.85


def walker_shares(links: DataFrame, follow: float = FOLLOW, tolerance: float = 1e-3) -> DataFrame:
    """``(token, score, words_before, words_after)`` for the nodes of ``links`` (``w1``, ``w2``, ``n``).

    A walker follows a link of its node with probability ``follow``, chosen in proportion to ``n``; otherwise,
    and from nodes without links, it jumps to any node. The scores add up to 1. Each is proved to be within
    ``tolerance`` of the exact one, relative. ``links`` has one row for each pair, without nulls; without
    rows the result is empty.

    The links and every step's scores are stored in the shared folder, so plans stay short and a lost
    executor repeats one step.
    """
    spark = links.sparkSession
    root = fresh_folder(spark, "centrality")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    links = stored(links.select("w1", "w2", "n"), "counts")
    starts = links.groupBy("w1").agg(F.sum("n").alias("total"))
    total = F.lit(links.agg(F.sum("n")).first()[0])
    links = stored(links.join(starts, "w1").select("w1", "w2", (F.col("n") / F.col("total")).alias("share"), (F.col("n") / total).alias("came")), "links")
    ends = links.select(F.col("w1").alias("token"), F.lit(0).alias("before"), F.lit(1).alias("after"), F.lit(0.0).alias("came")).unionByName(
        links.select(F.col("w2").alias("token"), F.lit(1).alias("before"), F.lit(0).alias("after"), "came")
    )
    nodes = stored(ends.groupBy("token").agg(F.sum("before").alias("words_before"), F.sum("after").alias("words_after"), F.sum("came").alias("came")), "nodes")
    size = nodes.count()
    if not size:
        return nodes.select("token", F.lit(0.0).alias("score"), "words_before", "words_after")
    # how often a node ends a link is close to its score
    scores = nodes.select("token", "words_before", "words_after", (follow * F.col("came") + (1 - follow) / size).alias("score"))
    followed = scores.agg(F.sum(F.when(F.col("words_after") > 0, F.col("score")))).first()[0]
    # what is left to change is at most follow / (1 - follow) times the last change, and no score is below (1 - follow) / size
    enough = tolerance * (1 - follow) ** 2 / follow / size
    change, step = 1.0, 0
    while change > enough:
        moved = links.join(scores.select(F.col("token").alias("w1"), "score"), "w1").groupBy("w2").agg(F.sum(F.col("share") * F.col("score")).alias("came"))
        jumped = (1 - follow * followed) / size
        after = scores.withColumnRenamed("score", "previous").join(moved.withColumnRenamed("w2", "token"), "token", "left")
        score = follow * F.coalesce("came", F.lit(0.0)) + jumped
        seen = Observation()
        after = after.select("token", "words_before", "words_after", "previous", score.alias("score")).observe(
            seen, F.sum(F.abs(F.col("score") - F.col("previous"))).alias("change"), F.sum(F.when(F.col("words_after") > 0, F.col("score")).otherwise(0.0)).alias("followed")
        )
        scores = stored(after, f"step={step}").drop("previous")
        change, followed, step = seen.get["change"], seen.get["followed"], step + 1
    return scores.select("token", "score", "words_before", "words_after")
