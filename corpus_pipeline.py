"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes (spark, docs, folder), where docs is what the stage before has kept and folder
holds the raw tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import bpe, line_dedup, mixing, ngram_join, quality_model
from loomstat.llm.bit_table import without
from loomstat.llm.queries import LANGUAGE_TARGETS, digest, tokenizer_file
from loomstat.session import fresh_folder
from loomstat.sources.tables import read_table

#: Documents with a lower share of good ones among their like are dropped.
LEAST_QUALITY = 0.3


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    known = quality_model.text_statistics(docs)
    model = quality_model.learn_quality(known, read_table(spark, folder, "labels"), F.lit(True))
    return docs.where(model.score("text") >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that many of them share; n_chars follows the text."""
    shorter = line_dedup.drop_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = ngram_join.group_texts(docs)
    return without(docs, groups.where("component_id <> doc_id").select("doc_id"), "doc_id")


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated until the languages have their target shares; none is dropped."""
    rates = mixing.document_rates(docs, LANGUAGE_TARGETS, F.col("lang"), least_rate=1.0)
    more = rates.where("copies > 1").select("doc_id", F.explode(F.sequence(F.lit(2), "copies")).alias("copy"))
    return docs.unionByName(docs.join(more.hint("shuffle_hash"), "doc_id").select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to."""
    encoded = bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", digest(F.col("decoded")).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_languages),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored before the next stage."""
    docs = read_table(spark, folder, "documents")
    root = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
