"""Corpus jobs: token and pair counts, frequency bands, top-k, stripes, prefixes, profiles.

Each job has two layers: a function of a file DataFrame ``(file_id, shard, path, text)``
that holds the logic (and is what tests feed with small hand-made files), and a function of
``(spark, folder)`` that reads the landed ``wiki_files`` table, keeps one row per file_id and
runs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions import text as tx
from loomstat.functions.sql_tokens import register_tokenizers
from loomstat.operators import counts as C
from loomstat.operators import pairs as P
from loomstat.operators import prefixes as X
from loomstat.operators import sketches as K
from loomstat.operators import stripes as S
from loomstat.operators.centrality import walker_shares
from loomstat.session import fresh_folder
from loomstat.sources.wiki import corpus_files, line_rows, read_wiki_files, utf8_bytes
from loomstat.sources.wiki import ingest_wiki_files as land_documents
from loomstat.sources.writers import read_by_shard, write_by_shard

BAND_CENTRE = 1000
BAND_RADIUS = 10
TOP_K = 100


# ---------------------------------------------------------------------------------------------
# Logic over a file DataFrame
# ---------------------------------------------------------------------------------------------


def word_counts(files: DataFrame, mode: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``(by..., token, n)`` for the tokens of ``mode`` over whole files."""
    return C.count_tokens(files, tx.file_tokens(F.col("text"), mode), by)


def raw_pair_rows(files: DataFrame) -> DataFrame:
    """``space`` tokens paired with the previous token of the same file, across lines, when
    that previous token is not empty; one row per occurrence."""
    return C.explode_pairs(files, P.file_pairs(tx.file_space_tokens("text"), previous_not_empty=True))


def raw_pairs(files: DataFrame) -> DataFrame:
    """The counts of :func:`raw_pair_rows`."""
    return C.count_by(raw_pair_rows(files), ("w1", "w2"))


def joined_raw_pairs(files: DataFrame) -> DataFrame:
    """The same pairs counted by ``w1:w2``, in one shuffle; pairs whose joined keys coincide count together."""
    return C.count_by(raw_pair_rows(files).select(F.concat_ws(":", "w1", "w2").alias("pair_key")), ("pair_key",))


def whole_word_pairs(files: DataFrame) -> DataFrame:
    """``whole_word`` tokens paired within each file, bridging dropped pieces and line ends."""
    pairs = P.file_pairs(tx.whole_word_tokens("text"))
    return C.count_by(C.explode_pairs(files, pairs), ("w1", "w2"))


def number_word_pairs_of_lines(skip_last: bool) -> Column:
    """Number-word pairs within lines of lower-cased ``space_or_dot`` tokens."""
    pairs = P.line_pairs(F.col("text"), tx.space_or_dot_lower_tokens, skip_last=skip_last)
    return F.filter(pairs, lambda p: tx.is_number_word(p["w1"], p["w2"]))


def number_word_line_pairs(files: DataFrame, skip_last: bool) -> DataFrame:
    """Counts of the number-word pairs within lines, filtered before the shuffle."""
    return C.count_by(C.explode_pairs(files, number_word_pairs_of_lines(skip_last)), ("w1", "w2"))


def shard_pairs(files: DataFrame, mode: str, number_word: bool = False, by: tuple[str, ...] = ("shard", "w1", "w2")) -> DataFrame:
    """``(shard, w1, w2, n)``: pairs of each shard's path-ordered token sequence, per shard.

    Without ``shard`` in ``by`` they are counted over all shards at once, in a single shuffle.
    """
    pairs = P.shard_sequence_pairs(files, tx.file_tokens(F.col("text"), mode))
    if number_word:
        pairs = pairs.where(tx.is_number_word(F.col("w1"), F.col("w2")))
    return C.count_by(pairs, by)


def summed(per_shard: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add per-shard counts over all shards."""
    return per_shard.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))


def pair_associations(pairs: DataFrame) -> DataFrame:
    """``(w1, w2, n, next_share, lift)``: how likely ``w2`` follows ``w1``, and how much more often
    than if words followed each other by chance."""
    first = pairs.groupBy("w1").agg(F.sum("n").cast("double").alias("_first"))
    second = pairs.groupBy("w2").agg(F.sum("n").cast("double").alias("_second"))
    total = pairs.select(F.sum("n").cast("double")).scalar()
    share = F.col("n") / F.col("_first")
    return pairs.join(first, "w1").join(second, "w2").select("w1", "w2", "n", share.alias("next_share"), (share * total / F.col("_second")).alias("lift"))


def merged_by_groups(per_shard: DataFrame, split: Sequence[Sequence[str]] = ()) -> DataFrame:
    """``(token, shards, n)``: shard counts added within each group of shards, then over the groups.

    Shards that ``split`` does not name are groups of their own; none may be named twice.
    """
    named = [(shard, str(number)) for number, group in enumerate(split) for shard in group]
    if len({shard for shard, _ in named}) < len(named):
        raise ValueError("a shard is in more than one group")
    groups = per_shard.sparkSession.createDataFrame(named, "shard string, _group string")
    alone = F.concat(F.lit("shard "), "shard")
    grouped = per_shard.join(F.broadcast(groups), "shard", "left").groupBy(F.coalesce("_group", alone).alias("_group"), "token")
    partial = grouped.agg(F.count(F.lit(1)).alias("shards"), F.sum("n").alias("n"))
    return partial.groupBy("token").agg(F.sum("shards").alias("shards"), F.sum("n").alias("n"))


def profile(files: DataFrame) -> DataFrame:
    """Per-shard size: files, empty files, lines, characters, bytes, words, distinct words."""
    sizes = files.groupBy("shard").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.length("text") == 0).alias("empty_files"),
        F.sum(F.size(tx.file_lines("text"))).alias("lines"),
        F.sum(F.char_length("text")).alias("chars"),
        F.sum(utf8_bytes("text")).alias("bytes"),
    )
    vocab = word_counts(files, "letter_run", ("shard",)).groupBy("shard").agg(
        F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )
    out = sizes.join(vocab, "shard", "left")
    return out.select(
        "shard",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("files", "empty_files", "lines", "chars", "bytes", "words", "distinct_words")],
    )


def mode_summary(files: DataFrame) -> DataFrame:
    """Token totals and vocabulary size of every tokenizer mode, in one pass over the files."""
    by_mode = F.array(*[F.struct(F.lit(m).alias("mode"), tx.file_tokens(F.col("text"), m).alias("tokens")) for m in tx.MODES])
    per_token = C.count_by(files.select(F.inline(by_mode)).select("mode", F.explode("tokens").alias("token")), ("mode", "token"))
    return per_token.groupBy("mode").agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count(F.lit(1)).cast("bigint").alias("distinct_tokens")
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------


def stored_by_shard(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written as a table with one folder per shard and read back."""
    write_by_shard(rows, path)
    return read_by_shard(rows.sparkSession, path)


def ingest_wiki_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The clean document table: one row per file_id with ``n_chars``, stored by shard below ``out``.

    ``report`` beside it has the number of repeated deliveries that were dropped.
    """
    out = out or fresh_folder(spark, "documents")
    documents, report = land_documents(read_wiki_files(spark, folder))
    report.write.parquet(f"{out}/report")
    return stored_by_shard(documents, f"{out}/documents")


def corpus_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per line of every distinct file: file_id, shard, line_no, line; stored by shard in ``out``."""
    lines = line_rows(corpus_files(spark, folder, ("file_id", "shard", "text")))
    return stored_by_shard(lines, out or fresh_folder(spark, "lines"))


def top100_letter_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent letter-run words with their rank (count desc, word asc)."""
    counts = word_counts(corpus_files(spark, folder, ("file_id", "text")), "letter_run")
    return C.ranked_top_k(counts, k, ("token",))


def raw_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated token, case and punctuation kept, with its count."""
    return word_counts(corpus_files(spark, folder, ("file_id", "text")), "space")


def raw_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of consecutive space tokens within each file, across its lines."""
    return raw_pairs(corpus_files(spark, folder, ("file_id", "text")))


def raw_pair_count_joined(spark: SparkSession, folder: str) -> DataFrame:
    """The raw pair counts keyed by the joined text ``w1:w2``."""
    return joined_raw_pairs(corpus_files(spark, folder, ("file_id", "text")))


def neighbour_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """For every space token, the map of its line neighbours to their counts."""
    return S.stripes(corpus_files(spark, folder, ("file_id", "text")))


def neighbour_counts_long(spark: SparkSession, folder: str) -> DataFrame:
    """The stripes in long form: token, neighbour, n."""
    return S.neighbour_counts(corpus_files(spark, folder, ("file_id", "text")))


def widest_stripes(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Tokens with the most distinct line neighbours: the largest stripes."""
    widths = S.stripe_widths(S.neighbour_counts(corpus_files(spark, folder, ("file_id", "text"))))
    return C.ranked_top_k(widths, k, ("token",), n="distinct_neighbours").select(
        "token", "distinct_neighbours", "neighbour_total", "rank"
    )


def stripe_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How neighbour entries are spread over stripes of each width, before the maps are built."""
    return S.stripe_skew(S.neighbour_counts(corpus_files(spark, folder, ("file_id", "text")), keep_lone=True))


def word_associations(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each whole word is to follow another within a file, and against chance.

    The pair counts are stored once in the shared folder, as the totals of both words read them too.
    """
    path = fresh_folder(spark, "pair-counts")
    whole_word_pairs(corpus_files(spark, folder, ("file_id", "text"))).write.parquet(path)
    return pair_associations(spark.read.parquet(path))


def word_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """How central each whole word is in the network of words that follow one another: its hubs score highest."""
    return walker_shares(whole_word_pairs(corpus_files(spark, folder, ("file_id", "text"))))


def long_word_number_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of 5-25 letter words and 2-12 digit numbers after sentence punctuation is blanked."""
    return word_counts(corpus_files(spark, folder, ("file_id", "text")), "word_or_number")


def word_band_1000(spark: SparkSession, folder: str, centre: int = BAND_CENTRE, radius: int = BAND_RADIUS) -> DataFrame:
    """Whole lowercase words whose total count lies strictly inside the band."""
    counts = word_counts(corpus_files(spark, folder, ("file_id", "text")), "whole_word")
    return C.in_band(counts, centre, radius)


def exact_count_words(spark: SparkSession, folder: str, count: int = BAND_CENTRE) -> DataFrame:
    """Whole lowercase words occurring exactly ``count`` times (the band of radius one)."""
    return word_band_1000(spark, folder, centre=count, radius=1)


def pair_band_1000(spark: SparkSession, folder: str, centre: int = BAND_CENTRE, radius: int = BAND_RADIUS) -> DataFrame:
    """Adjacent whole-word pairs within files whose total count lies inside the band."""
    return C.in_band(whole_word_pairs(corpus_files(spark, folder, ("file_id", "text"))), centre, radius)


def top100_words_ascending(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent whole lowercase words with rank; published by ascending count."""
    counts = word_counts(corpus_files(spark, folder, ("file_id", "text")), "whole_word")
    return C.ranked_top_k(counts, k, ("token",))


def top100_number_word_pairs(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent number-word pairs within lines, each line's last pair skipped."""
    counts = number_word_line_pairs(corpus_files(spark, folder, ("file_id", "text")), skip_last=True)
    return C.ranked_top_k(counts, k, ("w1", "w2"))


def number_word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All number-word pairs within lines, every pair of the line kept."""
    return number_word_line_pairs(corpus_files(spark, folder, ("file_id", "text")), skip_last=False)


def long_letter_run_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of greedy 5-25 letter runs, counted per shard input and merged."""
    per_shard = word_counts(corpus_files(spark, folder, ("file_id", "shard", "text")), "long_letter_run", ("shard",))
    return summed(per_shard, ("token",))


def digit_run_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of greedy 2-12 digit runs anywhere in the text, merged over shard inputs."""
    per_shard = word_counts(corpus_files(spark, folder, ("file_id", "shard", "text")), "digit_run", ("shard",))
    return summed(per_shard, ("token",))


def words_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Letter-run word counts of every shard separately: shard, token, n."""
    return word_counts(corpus_files(spark, folder, ("file_id", "shard", "text")), "letter_run", ("shard",))


def per_shard_word_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The counts of :func:`words_by_shard`, stored by shard in ``out``."""
    return stored_by_shard(words_by_shard(spark, folder), out or fresh_folder(spark, "shard-counts"))


def per_shard_counts_roundtrip(spark: SparkSession, folder: str, split: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Stored counts of each shard, merged in groups, beside a full recount of every word."""
    merged = merged_by_groups(per_shard_word_counts(spark, folder), split).withColumnRenamed("n", "merged_n")
    direct = word_counts(corpus_files(spark, folder, ("file_id", "text")), "letter_run").withColumnRenamed("n", "direct_n")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return merged.join(direct, "token", "full").select("token", zero("shards"), zero("merged_n"), zero("direct_n"))


def letter_word_band(spark: SparkSession, folder: str, centre: int = BAND_CENTRE, radius: int = BAND_RADIUS) -> DataFrame:
    """Letter-run words whose count merged over all shards lies inside the band."""
    return C.in_band(summed(words_by_shard(spark, folder), ("token",)), centre, radius)


def shard_letter_word_band(spark: SparkSession, folder: str, centre: int = BAND_CENTRE, radius: int = BAND_RADIUS) -> DataFrame:
    """For each shard alone, the letter-run words whose count there lies inside the band."""
    return C.in_band(words_by_shard(spark, folder), centre, radius)


def merge_listed_shard_counts(
    spark: SparkSession, folder: str, inputs: Sequence[str] = ("AA", "AB", "AA"), out: str | None = None
) -> DataFrame:
    """Letter-run counts for a list of shard inputs, merged as a bag (a repeat counts again); stored in ``out``."""
    listed = spark.createDataFrame([(s,) for s in inputs], "shard string")
    files = corpus_files(spark, folder, ("file_id", "shard", "text")).where(F.col("shard").isin(list(set(inputs))))
    per_shard = word_counts(files, "letter_run", ("shard",))
    out = out or fresh_folder(spark, "merged-counts")
    C.merge_listed(per_shard, listed, "shard", ("token",)).write.parquet(out)
    return spark.read.parquet(out)


def top_words_per_shard(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent letter-run words of each shard: shard, rank, token, n."""
    ranked = C.top_k_per_group(words_by_shard(spark, folder), "shard", k, ("token",))
    return ranked.select("shard", "rank", "token", "n")


def source_pair_band(spark: SparkSession, folder: str, centre: int = BAND_CENTRE, radius: int = BAND_RADIUS) -> DataFrame:
    """Letter-run pairs of each shard's sequence (bridging files), merged, inside the band."""
    return C.in_band(shard_pairs(corpus_files(spark, folder), "letter_run", by=("w1", "w2")), centre, radius)


def top100_letter_pairs(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent letter-run pairs within shards, bridging files, with rank."""
    counts = shard_pairs(corpus_files(spark, folder), "letter_run", by=("w1", "w2"))
    return C.ranked_top_k(counts, k, ("w1", "w2"))


def source_number_word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All case-kept number-word pairs of each shard's file sequence, counted over all shards."""
    return shard_pairs(corpus_files(spark, folder), "space_or_dot_case", number_word=True, by=("w1", "w2"))


def first100_number_word_pairs(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The first ``k`` case-kept number-word pairs in binary order of (w1, w2)."""
    return C.first_k(source_number_word_pair_counts(spark, folder), k, ("w1", "w2"))


def per_shard_counts(files: DataFrame, pairs: Column) -> DataFrame:
    """``(shard, w1, w2, n)`` of a column of pairs."""
    return C.count_by(C.explode_pairs(files, pairs, ("shard",)), ("shard", "w1", "w2"))


def written_band(per_shard: DataFrame, order: DataFrame, keys: tuple[str, ...], centre: int, radius: int, out: str) -> DataFrame:
    """The band of every prefix, written to a folder each and read back."""
    X.write_per_prefix(X.cumulative_band(per_shard, order, keys, centre, radius), order, out)
    schema = ", ".join([*(f"{key} string" for key in keys), "n bigint"])
    return X.read_per_prefix(per_shard.sparkSession, out, schema).select("last_shard", *keys, "n")


def cumulative_word_band(
    spark: SparkSession, folder: str, centre: int = BAND_CENTRE, radius: int = BAND_RADIUS, out: str | None = None
) -> DataFrame:
    """For each growing shard prefix, whole words whose count over the prefix is in the band.

    Each prefix has its own folder below ``out``. A stopped run goes on with the first one missing.
    """
    per_shard = word_counts(corpus_files(spark, folder, ("file_id", "shard", "text")), "whole_word", ("shard",))
    return written_band(per_shard, X.shard_order(read_wiki_files(spark, folder)), ("token",), centre, radius, out or fresh_folder(spark, "word-bands"))


def cumulative_pair_band(
    spark: SparkSession, folder: str, centre: int = BAND_CENTRE, radius: int = BAND_RADIUS, out: str | None = None
) -> DataFrame:
    """For each growing shard prefix, whole-word pairs whose count over the prefix is in the band;
    written like :func:`cumulative_word_band`."""
    files = corpus_files(spark, folder, ("file_id", "shard", "text"))
    per_shard = per_shard_counts(files, P.file_pairs(tx.whole_word_tokens("text")))
    return written_band(per_shard, X.shard_order(read_wiki_files(spark, folder)), ("w1", "w2"), centre, radius, out or fresh_folder(spark, "pair-bands"))


def cumulative_top100(spark: SparkSession, folder: str, k: int = TOP_K, out: str | None = None) -> DataFrame:
    """The two published top lists of every growing shard prefix: most frequent words, and pairs of a
    number and a word.

    Each list and prefix has a folder below ``out`` with its lines in ascending order of count. A
    stopped run goes on with the first one missing.
    """
    out = out or fresh_folder(spark, "top-lists")
    files, order = corpus_files(spark, folder, ("file_id", "shard", "text")), X.shard_order(read_wiki_files(spark, folder))
    lists = {
        "top100_words": (word_counts(files, "whole_word", ("shard",)), ("token",)),
        "top100_number_word_pairs": (per_shard_counts(files, number_word_pairs_of_lines(skip_last=True)), ("w1", "w2")),
    }
    found = []
    for job, (per_shard, keys) in lists.items():
        top = X.cumulative_top(per_shard, order, keys, k).select("last_shard", F.concat_ws(":", *keys).alias("token"), "n", "rank")
        X.write_per_prefix(top, order, f"{out}/{job}", lines_by=("n", "token"))
        back = X.read_per_prefix(spark, f"{out}/{job}", "token string, n bigint, rank int", lines=True)
        found.append(back.select(F.lit(job).alias("job"), "last_shard", "rank", "token", "n"))
    return found[0].unionByName(found[1])


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Word total and vocabulary size at every shard prefix in name order."""
    files = corpus_files(spark, folder, ("file_id", "shard", "text"))
    return X.vocabulary_growth(word_counts(files, "letter_run", ("shard",)), X.shard_order(read_wiki_files(spark, folder)))


def shard_corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: files, empty files, lines, characters, bytes, words and distinct words."""
    return profile(corpus_files(spark, folder, ("file_id", "shard", "text")))


def tokenizer_mode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals and vocabulary size of each tokenizer mode."""
    return mode_summary(corpus_files(spark, folder, ("file_id", "text")))


def sql_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of the corpus in each tokenizer mode with its count, by the SQL table functions."""
    functions = register_tokenizers(spark)
    counts = " UNION ALL ".join(
        f"SELECT '{name.removesuffix('_tokens')}' AS mode, token, count(*) AS n FROM {{files}}, LATERAL {name}(text) GROUP BY token" for name in functions
    )
    return spark.sql(counts, files=corpus_files(spark, folder, ("file_id", "text")))


def approx_distinct_words_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct letter-run words per shard from HLL sketches."""
    files = corpus_files(spark, folder, ("file_id", "shard", "text"))
    return K.approx_distinct(C.explode_tokens(files, tx.letter_run_tokens("text"), ("shard",)), "shard")


def approx_top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` heaviest letter-run words with estimated counts from a frequent-items sketch."""
    files = corpus_files(spark, folder, ("file_id", "text"))
    return K.approx_top(C.explode_tokens(files, tx.letter_run_tokens("text")), k)
