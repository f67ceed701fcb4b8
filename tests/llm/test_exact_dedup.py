"""Groups of equal texts against a plain grouping."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loomstat.llm.exact_dedup import LOWER, UPPER, group_equal_texts

TEXTS = [
    None, "", " ", "a", "A", "É", "é", "abcdefgh", "abcdefghabcdefgh", "ABCDEFGHabcdefgh", "abcdefghabcdefghX", "abcdefghabcdefghx",
    "long " * 400, "LONG " * 400, "long " * 401, "long " * 399 + "lone ", *["copied text of many rows"] * 30,
]


@pytest.mark.parametrize("block", [1, 7, 8, 8192])
def test_groups_equal_a_plain_grouping_at_any_block_size(spark, block):
    rows = [(i, text, -1, "x", 0) for i, text in enumerate(TEXTS) if block > 1 or len(text or "") < 100]
    frame = spark.createDataFrame(rows, "doc_id long, text string, name long, id string, row int").repartition(3)
    plain = {i: (text or "").translate(str.maketrans(UPPER, LOWER)) for i, text, *_ in rows}
    same = {text: [i for i in plain if plain[i] == text] for text in plain.values()}
    got = group_equal_texts(frame, [F.sha2(F.col("text").cast("binary"), 256).alias("digest")], block_bytes=block).collect()
    want = [(i, max(same[text]), len(same[text]), i == max(same[text]), hashlib.sha256(text.encode()).hexdigest()) for i, text in plain.items()]
    assert sorted(map(tuple, got)) == want


def test_one_of_repeated_rows_stays_and_null_ids_come_last(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "a"), (2, "A"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = group_equal_texts(frame).collect()
    assert sorted((row.keep_id, row.group_size) for row in got if row.keep_id) == [(2, 4)] * 4
    assert sorted(str(row.doc_id) for row in got if row.kept) == ["2", "None"]


def test_no_texts_give_no_rows(spark):
    assert group_equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
