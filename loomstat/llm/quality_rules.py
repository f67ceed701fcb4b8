"""Quality rules as a table of thresholds, compiled into one native Spark projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import whole_text

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is was that for it with as on be at by this are or from "
    "le la les de des du et un une en est que qui dans pour sur par au "
    "der die das und den von zu mit sich ist ein eine nicht auf als "
    "el los las y del se una con no su al lo"
).split()


class Rule(NamedTuple):
    """A document passes if the metric lies between the two bounds, both included."""

    metric: str
    least: float
    most: float


#: Ratios are per word, or per line for lines. Texts of every script and language pass the
#: length rules; the symbol rules catch tables, markup and shouting.
RULES = (
    Rule("chars_per_word", 1.5, 25.0),
    Rule("symbols_per_word", 0.0, 0.2),
    Rule("exclamations_per_word", 0.0, 0.3),
    Rule("stop_words_per_word", 0.01, 0.9),
    Rule("repeated_line_ratio", 0.0, 0.5),
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where body uses it in a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def covered_words(windows: Column) -> Column:
    """Words inside windows found twice or more, from the window hashes by position."""

    def by_runs(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"]
        twice = F.filter(ordered, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        return bound(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(bound(placed, by_runs))


def repeated_words(words: Column) -> Column:
    """How many words stand in windows of eight words that the text holds twice or more."""

    def widened(by: int) -> Callable[[Column], Column]:
        return lambda hashes: F.transform(hashes, lambda value, i: F.xxhash64(value, F.get(hashes, i + by)))

    # hashes of 2, 4 and 8 words, each from two of the size before
    windows = F.transform(words, lambda word: F.xxhash64(word))
    for by in (1, 2, 4):
        windows = bound(windows, widened(by))
    whole = bound(windows, lambda hashes: F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)))
    return F.when(F.size(words) > WINDOW, bound(whole, covered_words)).otherwise(F.lit(0).cast("long"))


def passes(rules: Sequence[Rule], metrics: dict[str, Column]) -> Column:
    """One condition for the whole table. A metric without a value passes."""
    verdict = F.lit(True)
    for rule in rules:
        verdict &= F.coalesce(metrics[rule.metric].between(rule.least, rule.most), F.lit(True))
    return verdict


def apply_rules(
    texts: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text", least_words: int = 20, most_repeated: int = 30
) -> DataFrame:
    """Counts, ratios and the verdict of every text, one row per input row.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` percent of them
    in repeated windows. ``kept``: not that, and inside every rule. Null and empty texts have no
    words and fail. Repeated rows and null ids stay as they are; other columns are left out.
    """
    text = whole_text(text_column)
    rows = texts.select(F.col(id_column), text.alias("text"), F.array_remove(F.split(text, WHITE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        F.col(id_column),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^!]+", "")).alias("n_exclamations"),
        F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))).alias("n_stop_words"),
        bound(lines, lambda found: F.struct(F.size(found).alias("lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("repeated"))).alias("line"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    words = F.nullif(F.col("n_words"), F.lit(0))
    metrics = {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("n_exclamations") / words,
        "stop_words_per_word": F.col("n_stop_words") / words,
        "repeated_line_ratio": F.col("line.repeated") / F.nullif(F.col("line.lines"), F.lit(0)),
    }
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return rows.select(
        id_column, "n_words", "word_chars", "n_symbols", F.col("line.repeated").alias("n_dup_lines"), "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(rules, metrics)).alias("kept"), *(value.alias(name) for name, value in metrics.items()),
    )
