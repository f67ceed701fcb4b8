"""The articles inside the corpus files, and a weighted word index over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import letter_run_tokens
from loomstat.session import fresh_folder
from loomstat.sources.wiki import corpus_files

# An article starts at a line that begins with "<doc ".
ARTICLE_START = r"(?<=[\r\n])(?=<doc )"
FIRST_LINE = r"\A[^\r\n]*"
CLOSING_LINE = r"(?<=[\r\n])</doc>(?=[\r\n]|\z)"


def attribute(article: Column, name: str) -> Column:
    """The quoted value after ``name=`` on the article's first line, null when there is none."""
    pattern = rf'\A[^\r\n]*?{name}="([^"\r\n]*)"'
    return F.when(article.rlike(pattern), F.regexp_extract(article, pattern, 1))


def split_articles(files: DataFrame) -> DataFrame:
    """``(file_id, article_no, article_id, title, text)``; what precedes a file's first article is left out.

    ``text`` is the article without its ``<doc`` and ``</doc>`` lines.
    """
    parts = F.filter(F.split("text", ARTICLE_START), lambda part: part.startswith("<doc "))
    part = F.col("_part")
    body = F.regexp_replace(F.regexp_replace(part, FIRST_LINE, ""), CLOSING_LINE, "")
    return files.select("file_id", F.posexplode(parts).alias("article_no", "_part")).select(
        "file_id", "article_no", attribute(part, "id").alias("article_id"), attribute(part, "title").alias("title"), body.alias("text")
    )


def word_index(articles: DataFrame) -> DataFrame:
    """``(file_id, article_no, article_id, token, n, weight)``: a word weighs more the more often the
    article has it and the fewer articles do. Articles without words count among all articles.

    The articles' texts are dealt out before they are cut into words, so that the words of an article are
    counted where it lies; the counts take several times the room of the texts.
    """
    place = ("file_id", "article_no", "article_id")
    words = articles.repartition("file_id", "article_no").select(*place, F.explode(letter_run_tokens("text")).alias("token"))
    counts = words.groupBy(*place, "token").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("_articles"))
    total = articles.select(F.count(F.lit(1))).scalar()
    return counts.join(spread, "token").select(*place, "token", "n", (F.col("n") * F.ln(total / F.col("_articles"))).alias("weight"))


def article_search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the tables ``articles`` and ``index`` below ``out`` (else a new shared folder); return the index."""
    out = out or fresh_folder(spark, "article-index")
    split_articles(corpus_files(spark, folder, ("file_id", "text"))).write.parquet(f"{out}/articles")
    word_index(spark.read.parquet(f"{out}/articles")).write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")
