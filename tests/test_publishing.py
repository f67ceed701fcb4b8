"""Articles and their index, published outputs, loaded inputs, survival predictions, model ranks."""

import math
import os

from conftest import files_df
from pyspark.sql import functions as F

from loomstat.plans import articles, corpus, publishing
from loomstat.session import fresh_folder


def test_articles_and_word_weights(spark):
    # Made-up files: text before an article, CRLF breaks, a missing id, an article without words.
    first = 'before\r\n<doc id="7" title="Sun">\r\nSun\r\nthe SUN</doc>\r\n</doc>\r\n<doc url="x">\n12\n</doc>\n'
    files = files_df(spark, [(1, "AA", "a", first), (2, "AA", "b", '<doc id="" title="T">\rthe <doc \r</doc>'), (3, "AA", "c", "")])
    found = articles.split_articles(files)
    places = {(r.file_id, r.article_no): (r.article_id, r.title) for r in found.collect()}
    assert places == {(1, 0): ("7", "Sun"), (1, 1): (None, None), (2, 0): ("", "T")}
    index = {(r.file_id, r.article_no, r.token): (r.n, round(r.weight, 9)) for r in articles.word_index(found).collect()}
    rare, shared = math.log(3), math.log(3 / 2)
    assert index == {
        (1, 0, "sun"): (2, round(2 * rare, 9)), (1, 0, "the"): (1, round(shared, 9)), (1, 0, "doc"): (1, round(shared, 9)),
        (2, 0, "the"): (1, round(shared, 9)), (2, 0, "doc"): (1, round(shared, 9)),
    }


def test_published_outputs_hold_the_jobs_rows(spark, data_root):
    folder, root = os.path.join(data_root, "sf0.001"), fresh_folder(spark, "publish-test")
    report = {r.output: (r.lines, r.total) for r in publishing.publish_corpus_outputs(spark, folder, root=root).collect()}
    assert len(report) == 14
    for name, (job, _, _) in (publishing.TAB_OUTPUTS | publishing.TUPLE_OUTPUTS).items():
        want = job(spark, folder).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        assert report[name] == tuple(want), name
    stripes = corpus.neighbour_counts_long(spark, folder).agg(F.sum("n")).first()[0]
    assert report["neighbour_stripes"][1] == stripes and stripes % 2 == 0
    before = publishing.latest(spark, root)
    none = publishing.publish_corpus_outputs(spark, folder, shards=["no such shard"], root=root).collect()
    assert len(none) == 14 and all((r.lines, r.total) == (0, 0) for r in none)
    assert publishing.latest(spark, root) != before


def test_loaded_inputs_account_for_every_row(spark, data_root):
    root = fresh_folder(spark, "load-test")
    for folder in ("sf0.001", "odd"):
        rows = publishing.load_inputs(spark, os.path.join(data_root, folder), root).collect()
        assert len(rows) == 5
        assert all(r.rows_read == r.repeats_dropped + r.rejected + r.rows_written for r in rows), rows


def test_words_are_counted_where_their_article_lies(spark, capsys):
    found = spark.createDataFrame([(1, 0, "7", "one two two")], "file_id long, article_no int, article_id string, text string")
    articles.word_index(found).explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and not any("article_no#" in line and "token#" in line for line in moves)
