"""Text files in pieces, and stored counts under corrections, against plain recounts."""

import re
from itertools import permutations

import pytest
from loomstat.plans.corrections import apply_changes, current_counts, signed_counts
from loomstat.session import fresh_folder
from loomstat.sources.wiki import distinct_files, read_wiki_files, without_repeats

#: Capitals whose lower case holds a plain letter, and characters of two to four bytes.
ODD_TEXT = "OneKing twİo cafés \U0001f600x\U0001f600 €and KK end" + "long" * 9


def words(text: str) -> list[str]:
    return re.findall("[a-z]+", text.lower())


CHANGES = [[(1, 1, "a b b"), (2, 1, None)], [(1, 2, None), (3, 5, "c a")], [(2, 3, "b"), (1, 3, "z a")]]


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_corrected_counts_equal_a_recount_in_any_order(spark, order):
    # Made-up deliveries: corrected, withdrawn and restored texts.
    store = fresh_folder(spark, "corrected")
    frame = lambda rows: spark.createDataFrame(rows, "file_id long, version int, text string")
    assert current_counts(spark, store).count() == 0
    apply_changes(spark, store, frame([(1, 0, "a a"), (2, 0, "b"), (4, 0, "café a"), (4, 0, "café a")]))
    for number in order:
        apply_changes(spark, store, frame(CHANGES[number]))
    got = apply_changes(spark, store, frame(CHANGES[order[0]]))  # a repeated batch does nothing
    assert {tuple(row) for row in got.collect()} == {("a", 3, 3), ("b", 1, 1), ("c", 1, 1), ("z", 1, 1), ("caf", 1, 1)}


def test_repeats_are_left_out_without_moving_texts(spark, data_root):
    folder = fresh_folder(spark, "many-parts")
    raw = read_wiki_files(spark, f"{data_root}/sf0.001")
    raw.union(raw.limit(5)).repartition(12).write.parquet(f"{folder}/wiki_files.parquet")
    found = without_repeats(read_wiki_files(spark, folder))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, distinct_files(raw).collect()))


def test_words_of_files_are_added_up_in_one_shuffle(spark, capsys):
    texts = spark.createDataFrame([(1, "a b a"), (2, "B!"), (3, ""), (4, None)], "file_id long, text string")
    counts = signed_counts(texts, -1)
    counts.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert {tuple(row) for row in counts.collect()} == {("a", -1, -2), ("b", -2, -2)}
