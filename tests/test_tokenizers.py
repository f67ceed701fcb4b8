"""Tokenizer modes, line splitting and pairing on small hand-made texts."""

from conftest import files_df
from pyspark.sql import functions as F

from loomstat.functions import text as tx
from loomstat.plans import corpus as Q

SAMPLE = "Hello, world! café abc123 snake_case don't 3.14 Miles 12 cats (again)"


def tokens(spark, expr, value):
    return spark.createDataFrame([(value,)], "text string").select(expr.alias("t")).first()["t"]


def test_modes_on_one_line(spark):
    t = lambda fn: tokens(spark, fn(F.col("text")), SAMPLE)
    assert t(tx.space_tokens) == SAMPLE.split(" ")
    assert t(tx.word_or_number_tokens) == "hello world 14 miles 12".split()
    assert t(tx.whole_word_tokens) == "hello world don t miles cats again".split()
    assert t(tx.letter_run_tokens) == "hello world caf abc snake case don t miles cats again".split()
    assert t(tx.long_letter_run_tokens) == "hello world snake miles again".split()
    assert t(tx.digit_run_tokens) == ["123", "14", "12"]
    assert t(tx.space_or_dot_case_tokens) == "Hello, world! café abc123 snake_case don't 3 14 Miles 12 cats (again)".split()


def test_word_or_number_drops_whole_tokens(spark):
    # "3.14" becomes "3 14": "14" is two digits and kept, "3" is too short.
    assert tokens(spark, tx.word_or_number_tokens(F.col("text")), "3.14 abc123 0007 " + "x" * 26) == ["14", "0007"]


def test_space_split_edges(spark):
    t = lambda v: tokens(spark, tx.space_tokens(F.col("text")), v)
    assert t("") == [""]
    assert t("  ") == []
    assert t(" a  b  ") == ["", "a", "", "b"]
    assert t("a\tb") == ["a\tb"]


def test_long_runs_are_cut_greedily(spark):
    t = lambda v: tokens(spark, tx.long_letter_run_tokens(F.col("text")), v)
    assert [len(x) for x in t("a" * 30)] == [25, 5]
    assert [len(x) for x in t("a" * 27)] == [25]
    assert t("abcd") == []
    assert tokens(spark, tx.digit_run_tokens(F.col("text")), "1,234 21.30 " + "9" * 13 + " ٣٣") == ["234", "21", "30", "9" * 12]


def test_dot_split_edges(spark):
    t = lambda v: tokens(spark, tx.space_or_dot_case_tokens(F.col("text")), v)
    assert t("") == [""]
    assert t(" .\n") == []
    assert t(".a..b.") == ["", "a", "b"]


def test_lines(spark):
    t = lambda v: tokens(spark, tx.file_lines(F.col("text")), v)
    assert t("") == []
    assert t("\n") == [""]
    assert t("a\r\nb\rc\nd\n") == ["a", "b", "c", "d"]
    assert t("a\n\n") == ["a", ""]
    assert t("a\r\n") == ["a"]


def test_pair_scopes(spark):
    docs = files_df(spark, [(1, "S", "p1", "The cat, 42 cats\nran"), (2, "S", "p2", "123"), (3, "S", "p3", "the cat")])
    per_file = {(r["w1"], r["w2"]): r["n"] for r in Q.whole_word_pairs(docs).collect()}
    assert per_file == {("the", "cat"): 2, ("cat", "cats"): 1, ("cats", "ran"): 1}
    per_shard = {(r["w1"], r["w2"]): r["n"] for r in Q.summed(Q.shard_pairs(docs, "letter_run"), ("w1", "w2")).collect()}
    assert {(r["w1"], r["w2"]): r["n"] for r in Q.shard_pairs(docs, "letter_run", by=("w1", "w2")).collect()} == per_shard
    assert per_shard == {**per_file, ("ran", "the"): 1}


def test_number_word_pairs(spark):
    docs = files_df(spark, [(1, "S", "p1", "won 3 Cups and 12 medals\nran 3.5 miles in 1999\nthen left")])
    top = {(r["w1"], r["w2"]) for r in Q.number_word_line_pairs(docs, skip_last=True).collect()}
    assert top == {("3", "cups"), ("5", "miles")}
    every = {(r["w1"], r["w2"]) for r in Q.number_word_line_pairs(docs, skip_last=False).collect()}
    assert every == {("3", "cups"), ("12", "medals"), ("5", "miles")}
    kept_case = {(r["w1"], r["w2"]) for r in Q.shard_pairs(docs, "space_or_dot_case", number_word=True).collect()}
    assert kept_case == {("12", "medals"), ("5", "miles"), ("1999", "then")}


def test_shard_bridges_skip_files_without_words_and_never_cross_shards(spark):
    docs = files_df(
        spark,
        [(1, "A", "a/1", "x y"), (2, "A", "a/2", "123 !"), (3, "A", "a/3", "z"), (4, "B", "b/1", "w"), (5, "A", "a/0", "v")],
    )
    pairs = sorted((r["shard"], r["w1"], r["w2"]) for r in Q.shard_pairs(docs, "letter_run").collect())
    assert pairs == [("A", "v", "x"), ("A", "x", "y"), ("A", "y", "z")]


def test_unicode_line_ends_belong_to_the_token(spark):
    from pyspark.sql import functions as F

    from loomstat.functions.text import WORD_OR_NUMBER, is_number_word

    rows = spark.createDataFrame([("12", "hello"), ("12", "hello "), ("12\u0085", "hello")], "a string, b string")
    got = rows.select(is_number_word(F.col("a"), F.col("b")), F.col("b").rlike(WORD_OR_NUMBER)).collect()
    assert [tuple(row) for row in got] == [(True, True), (False, False), (False, True)]


def test_pairs_cut_their_text_into_tokens_once(spark):
    pairs = spark.createDataFrame([("a b c",), (None,), ("a",)], "text string").select(F.inline(tx.adjacent_pairs(F.split("text", " "))))
    assert [tuple(row) for row in pairs.collect()] == [("a", "b"), ("b", "c")]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
