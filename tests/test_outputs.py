"""What the jobs leave behind: CSV that reads back as it was, replaced outputs, tables by shard, quarantine."""

import datetime

from loomstat.plans import corpus
from loomstat.session import fresh_folder
from loomstat.sources.tables import WIKI_FILES_SCHEMA


def test_documents_are_stored_by_shard_with_a_count_of_repeats(spark):
    folder, out = fresh_folder(spark, "landing"), fresh_folder(spark, "documents")
    at = datetime.datetime(2026, 2, 1)
    rows = [(1, "07", "p", "a\nb", at), (1, "07", "p", "a\nb", at), (2, "AB", "q", "", at)]
    spark.createDataFrame(rows, WIKI_FILES_SCHEMA).write.parquet(f"{folder}/wiki_files.parquet")
    assert {(row.file_id, row.shard, row.n_chars) for row in corpus.ingest_wiki_files(spark, folder, out).collect()} == {(1, "07", 3), (2, "AB", 0)}
    assert spark.read.parquet(f"{out}/report").first().dropped_repeats == 1
    assert spark.read.parquet(f"{out}/documents/folder=shard-07").count() == 1
    lines = fresh_folder(spark, "lines")
    assert sorted(map(tuple, corpus.corpus_lines(spark, folder, lines).collect())) == [(1, "07", 0, "a"), (1, "07", 1, "b")]
