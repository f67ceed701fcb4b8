"""Every operator on small rows against a plain computation, odd rows included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loomstat.llm import bpe, embedding_dedup, line_dedup, lm, mixing, ngram_join, quality_model, quality_rules, token_counts, url_filter

LONG_LINE = "this long line stands in a good many documents of the corpus"
WORDS = "the of and house river stone bread window garden letter market winter".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ing"]) for _ in range(words))


TEXTS = [
    None, "", "   ", "\n\n", "short", prose(1, 120), prose(1, 120), prose(1, 117) + " a b c", prose(2, 3000), "x" * 5000,
    "one  two \t three\x1cfour <|endoftext|> it's ÉÑß é", *[f"{prose(i, 30)}\n  {LONG_LINE.upper()}\n{LONG_LINE}" for i in range(10, 17)],
]


@pytest.fixture(scope="module")
def texts(spark):
    """Nulls, blanks, repeated and long texts, and columns named like those of the results."""
    rows = [(i, text, "x", 1.5, "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_tokens double, hash string").repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(frame, key="doc_id"):
    rows = {row[key]: row for row in frame.collect()}
    return rows


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_bpe_round_trip_of_pieces_equals_the_tokenizer(texts, name):
    plain = Tokenizer.from_file(tokenizer(name))
    got = by_id(bpe.encode_texts(texts, tokenizer(name), piece_chars=600))
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == ids
        assert got[i].decoded == plain.decode(ids, skip_special_tokens=False)


def test_bpe_keeps_repeated_long_rows(spark):
    rows = spark.createDataFrame([(1, "ab" * 900)] * 2, "doc_id long, text string")
    assert bpe.encode_texts(rows, tokenizer("word_bpe_49k.json"), piece_chars=500).count() == 2


def test_token_counts_equal_the_model(texts):
    plain = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = by_id(token_counts.count_tokens(texts, tokenizer("piece_bpe_32k.model")))
    for i, text in enumerate(TEXTS):
        assert (got[i].n_bytes, got[i].n_tokens) == (len((text or "").encode()), len(plain.encode(text or "")))


def test_quality_rules_keep_prose_and_drop_junk(spark):
    rows = [(1, prose(3, 200)), (2, " ".join(f"{word}###" for word in prose(3, 200).split())), (3, "same words again " * 40), (4, None), (5, "")]
    got = by_id(quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert (got[3].n_repeat_words, got[3].n_words, got[4].n_words) == (120, 120, 0)


def test_repeated_lines_stay_in_the_last_document_only(texts):
    got = by_id(line_dedup.drop_repeated_lines(texts))
    last = len(TEXTS) - 1
    assert got[last].text == TEXTS[last] and got[last].n_dropped == 0
    for i in range(last - 6, last):
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == (TEXTS[i].split("\n")[0], 3, 2)
    assert (got[0].text, got[0].n_lines, got[3].n_lines, got[4].id) == ("", 1, 3, "x")


def test_near_duplicates_equal_all_pairs(texts):
    got = by_id(ngram_join.group_texts(texts))
    sets = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    assert {i: (row.n_shingles, row.component_id) for i, row in got.items()} == {i: (len(each), least[i]) for i, each in enumerate(sets)}


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    vectors = [(centres[i % 6] + draw.normal(scale=0.12, size=16)).tolist() for i in range(240)]
    rows = [(i, vector, i % 2) for i, vector in enumerate(vectors)] + [(300 + i, vectors[0], 0) for i in range(3)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, vectors[0], None), (404, [], 0), (405, [1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = by_id(embedding_dedup.link_vectors(frame, block=16), "vec_id")
    sound = [row for row in rows if row[0] < 400]
    x = np.array([row[1] for row in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([row[2] for row in sound])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([row[0] for row in sound])
    least = ids.copy()
    for _ in ids:
        least = np.minimum(least, np.where(linked, least, 10**9).min(axis=1))
    assert {i: (got[i].n_links, got[i].component_id) for i in ids.tolist()} == dict(zip(ids.tolist(), zip(linked.sum(axis=1).tolist(), least.tolist())))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(400, 406))


def test_language_model_keeps_exact_unigrams(texts):
    got = by_id(lm.score_texts(texts, F.col("doc_id") % 7 == 2))
    counts = Counter(word for i, text in enumerate(TEXTS) if i % 7 != 2 for word in [*(text or "").encode().lower().split(), b""])
    total = sum(counts.values())
    for i, text in enumerate(TEXTS):
        words = [*(text or "").encode().lower().split(), b""]
        base = sum(np.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[word] > 0 for word in words), total)
        assert got[i].base_score == pytest.approx(base)


def test_hashed_words_are_equal_when_the_words_are():
    # Made-up texts: control characters, other alphabets and a text longer than what is hashed at once.
    texts = ["", " \n", "The the\tTHE\x0bx", "a\x00 a \x00a a\x1ca É é", " ".join(f"w{i % 9000}" for i in range(30_000)), "b a ab ba"]
    words = [b"", *(word for text in texts for word in [*text.encode().lower().split(), b""])]
    hashes, sizes = lm.hashed_words(texts)
    assert sizes.tolist() == [len(text.encode().split()) + 1 for text in texts]
    assert len(hashes) == len(words) and len(set(zip(hashes.tolist(), words))) == len(set(words)) == len(set(hashes.tolist()))


def test_language_model_scores_are_read_without_another_shuffle(texts, capsys):
    lm.score_texts(texts, F.lit(False)).explain()
    assert "Exchange" not in capsys.readouterr().out


def interpolated(counts: Counter, total: int, distinct: int, context: tuple, word: bytes) -> float:
    """The chance of a word behind a context, from the counts of all n-grams of one to three words."""
    if not context:
        return (counts[(word,)] + 1) / (total + distinct + 1)
    shorter = interpolated(counts, total, distinct, context[1:], word)
    followers = [n for ngram, n in counts.items() if len(ngram) == len(context) + 1 and ngram[:-1] == context and n > 1]
    if not followers:
        return shorter
    n = counts[(*context, word)]
    return ((n - 0.75 if n > 1 else 0) + (counts[context] - sum(followers) + 0.75 * len(followers)) * shorter) / counts[context]


def test_language_model_equals_plain_interpolation_at_any_corpus_size(spark):
    # Made-up texts: a rare phrase that occurs twice beside a growing number of other words.
    rows = [(i, prose(i, 60)) for i in range(40)] + [(40, "quartz lanterns hum"), (41, "quartz lanterns hum"), (42, "quartz lanterns hum the unseen"), (43, None), (43, None)]
    plain = [[b"", *(text or "").encode().lower().split(), b""] for _, text in rows]
    counts = Counter()
    for words in plain[:42] + plain[43:]:
        counts.update((word,) for word in words[1:])
        counts.update(tuple(words[i : i + n]) for n in (2, 3) for i in range(len(words) - n + 1))
    vocabulary = [ngram[0] for ngram in counts if len(ngram) == 1]
    size = sum(counts[(word,)] for word in vocabulary), len(vocabulary)
    for context in [(), (b"",), (b"quartz", b"lanterns"), (b"the",)]:
        assert sum(interpolated(counts, *size, context, word) for word in [*vocabulary, b"unseen"]) == pytest.approx(1)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for piece in (7, 500_000):
        got = by_id(lm.score_texts(frame, F.col("doc_id") == 42, piece_words=piece))
        for i in [0, 17, 39, 40, 41, 42, 43]:
            words = plain[i]
            want = sum(np.log10(interpolated(counts, *size, tuple(words[max(0, at - 2) : at]), words[at])) for at in range(1, len(words)))
            assert got[i].score == pytest.approx(want)
        assert len(got) == 44


def test_longest_url_rule_decides(spark):
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/")]
    urls = {
        "http://A.Example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/#top": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, url) for i, url in enumerate(urls)] * 40, "page_id long, url string")
    got = url_filter.judge_urls(rows, rules)
    assert got.count() == 40 * len(urls)
    assert {tuple(row) for row in got.collect()} == {(i, *want) for i, want in enumerate(urls.values())}


def test_quality_model_ranks_held_out_texts(spark):
    texts = [(i, prose(i, 80) if i % 2 else " ".join(word.upper() + "!!" for word in prose(i, 80).split())) for i in range(200)] + [(200, None), (201, "")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(500, None)], "doc_id long, quality int")
    got = by_id(quality_model.score_quality(frame, labels, F.col("doc_id") % 5 != 0))
    assert all(got[i].predicted == i % 2 for i in range(0, 200, 5)) and all(0 <= row.score <= 1 for row in got.values())
    assert {row.score for row in quality_model.score_quality(frame, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_rates_meet_the_targets(spark):
    rows = [(i, "la maison été " * 20 if i % 4 == 0 else "the house with what " * 15, "fr" if i % 4 == 0 else "en") for i in range(400)] + [(400, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for least in (0.0, 1.0):
        got = mixing.document_rates(frame, {"en": 0.5, "fr": 0.5}, F.col("lang"), least_rate=least).collect()
        tokens = np.array([np.array(row.memberships) * row.n_tokens * row.rate for row in got]).sum(axis=0)
        assert tokens / tokens.sum() == pytest.approx([0.5, 0.5], abs=0.01)
        assert min(row.rate for row in got) >= least


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string")
    assert bpe.encode_texts(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(none, tokenizer("piece_bpe_32k.model")).count() == 0
    assert quality_rules.apply_rules(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert ngram_join.group_texts(none).count() == 0
    assert lm.score_texts(none, F.lit(False)).count() == 0
    assert mixing.document_rates(none, {"en": 1.0}, F.lit("en")).count() == 0
    assert embedding_dedup.link_vectors(vectors).count() == 0
    assert url_filter.judge_urls(pages, [url_filter.Rule("allow", "com")]).count() == 0
