"""The corpus operators over the tables of a folder, each with its production settings.

Every function takes ``(spark, folder)`` and returns one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import bpe, embedding_dedup, exact_dedup, lexical_search, line_dedup, lm, mixing, ngram_join, quality_model, quality_rules, token_counts, url_filter
from loomstat.sources.tables import read_table

#: Longer texts do not fit the context of the models that read them.
TOKEN_LIMIT = 4096
URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

#: Shares of the corpus by language.
LANGUAGE_TARGETS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: Column) -> Column:
    """Lower-case hex of the SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode_texts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(ids).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol, line and repetition counts of every document, and the rules' verdict."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped of every document, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm.score_texts(read_table(spark, folder, "documents"), held_out)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return embedding_dedup.link_vectors(read_table(spark, folder, "embeddings"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of five words."""
    return ngram_join.group_texts(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = quality_model.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document belongs in a corpus with the target shares of languages."""
    return mixing.document_rates(read_table(spark, folder, "documents"), LANGUAGE_TARGETS, F.col("lang")).drop("row")


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, which of them stays, and a digest of the text."""
    return exact_dedup.group_equal_texts(read_table(spark, folder, "documents"), [digest(F.col("text")).alias("text_sha256")])


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))
