"""Line splitting and the corpus tokenizer modes, as native Spark column expressions.

Every tokenizer here is a built-in string or array expression (regex split, regex extract,
higher-order ``filter``/``transform``/``zip_with``), so tokenization runs inside the JVM and
needs no shuffle: each file or line is tokenized where it was read.

The modes differ on purpose; each reproduces one family of counting jobs:

============================  ===========================================================
mode                          tokens
============================  ===========================================================
``space``                     split a line at every single space, case and punctuation kept
``word_or_number``            ``!?.,`` to spaces, lower-case, split at white space, keep
                              tokens that are wholly 5-25 letters a-z or 2-12 digits
``whole_word``                ``!?.,`` to spaces, lower-case, maximal runs of Unicode
                              letters/digits/underscore, keep runs made only of a-z
``letter_run``                every maximal run of a-z in the lower-cased text
``long_letter_run``           greedy, non-overlapping a-z runs of 5 to 25 letters
``digit_run``                 greedy, non-overlapping runs of 2 to 12 digits 0-9
``space_or_dot_lower``        per line, lower-cased, split at runs of dots and blanks
``space_or_dot_case``         per file, case kept, split at runs of dots and white space
============================  ===========================================================
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One line break: CRLF counts as a single break.
LINE_BREAK = r"\r\n|\r|\n"
# One line break at the very end of the text (Java's \z is the absolute end).
FINAL_BREAK = r"(?:\r\n|\r|\n)\z"
# What ends a token of the word-or-number mode: white space, and punctuation that counts as a space.
BETWEEN_WORDS = r" \t\n\x0B\f\r!?.,"
# White space as the corpus jobs define it: space, tab, LF, VT, FF, CR.
WHITE_SPACE = r"[ \t\n\x0B\f\r]"
# Sentence punctuation that the word jobs turn into spaces.
SENTENCE_PUNCTUATION = "!?.,"

WORD_OR_NUMBER = r"\A(?:[a-z]{5,25}|[0-9]{2,12})\z"
# Matches every token; its group is empty for one that is neither a word nor a number.
ANY_WORD_OR_NUMBER = rf"((?:[a-z]{{5,25}}+|[0-9]{{2,12}}+)(?![^{BETWEEN_WORDS}]))|[^{BETWEEN_WORDS}]++"
ONLY_LETTERS = r"\A[a-z]+\z"
ONLY_DIGITS = r"\A[0-9]+\z"
UNICODE_WORD_RUN = r"[\p{L}\p{Nd}_]+"

MODES = (
    "space",
    "word_or_number",
    "whole_word",
    "letter_run",
    "long_letter_run",
    "digit_run",
    "space_or_dot_lower",
    "space_or_dot_case",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with one evaluation of the value, also where ``body`` uses it for every element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def file_lines(text: Column | str) -> Column:
    """The lines of a file: drop one final break, split at CRLF, CR or LF; empty text has none.

    Most texts have LF only, where a split at one character is several times as fast as a pattern.
    """
    text = _col(text)
    no_lines = F.array().cast("array<string>")
    without_final = F.when(text.endswith("\n"), F.left(text, F.char_length(text) - 1)).otherwise(text)
    lf_only = F.split(without_final, "\n")
    any_break = F.split(F.regexp_replace(text, FINAL_BREAK, ""), LINE_BREAK)
    return F.when(text == "", no_lines).when(text.contains("\r"), any_break).otherwise(lf_only)


def split_dropping_trailing(text: Column, separators: str, pattern: str) -> Column:
    """Split at ``pattern``, made of the characters ``separators``, and drop trailing
    empty tokens, the way Java's ``String.split`` does.

    Empty text gives one empty token; text made only of separators gives no token; a leading
    separator leaves a leading empty token.
    """
    stripped = F.rtrim(text) if separators == " " else F.rtrim(text, F.lit(separators))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def space_tokens(line: Column | str) -> Column:
    """``space`` mode on one line: split at every single space; an empty line is one empty token."""
    return split_dropping_trailing(_col(line), " ", " ")


def space_or_dot_lower_tokens(line: Column | str) -> Column:
    """``space_or_dot_lower`` on one line: lower-case, split at runs of dots, space, tab, VT, FF."""
    return split_dropping_trailing(F.lower(_col(line)), " \t\x0B\f.", r"[ \t\x0B\f.]+")


def space_or_dot_case_tokens(text: Column | str) -> Column:
    """``space_or_dot_case`` on a whole file: case kept, split at runs of dots and white space."""
    return split_dropping_trailing(_col(text), " \t\n\x0B\f\r.", r"[ \t\n\x0B\f\r.]+")


def word_or_number_tokens(text: Column | str) -> Column:
    """``word_or_number``: whole tokens of 5-25 letters a-z or 2-12 digits after punctuation is blanked.

    Line breaks are white space, so applying it to a whole file equals applying it per line.
    """
    return F.array_remove(F.regexp_extract_all(F.lower(_col(text)), F.lit(ANY_WORD_OR_NUMBER), 1), "")


def whole_word_tokens(text: Column | str) -> Column:
    """``whole_word``: maximal Unicode word runs of the lower-cased text that are only a-z.

    ``café``, ``abc123`` and ``snake_case`` give nothing; ``don't`` gives ``don`` and ``t``.
    Runs never span a line break, so a whole file gives its lines' words in order. Punctuation ends
    a run as a space does, so it needs no blanking first.
    """
    return F.filter(F.regexp_extract_all(F.lower(_col(text)), F.lit(UNICODE_WORD_RUN), 0), lambda t: t.rlike(ONLY_LETTERS))


def letter_run_tokens(text: Column | str) -> Column:
    """``letter_run``: every maximal run of a-z in the lower-cased text (``café`` gives ``caf``)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z]+"), 0)


def long_letter_run_tokens(text: Column | str) -> Column:
    """``long_letter_run``: greedy, non-overlapping matches of 5 to 25 letters a-z."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z]{5,25}"), 0)


def digit_run_tokens(text: Column | str) -> Column:
    """``digit_run``: greedy, non-overlapping runs of 2 to 12 ASCII digits, also inside words."""
    return F.regexp_extract_all(_col(text), F.lit("[0-9]{2,12}"), 0)


def file_space_tokens(text: Column | str) -> Column:
    """All ``space`` tokens of a file, line after line."""
    return F.flatten(F.transform(file_lines(text), space_tokens))


def file_tokens(text: Column | str, mode: str) -> Column:
    """The tokens of a whole file in the given mode, in text order."""
    text = _col(text)
    if mode == "space":
        return file_space_tokens(text)
    if mode == "space_or_dot_lower":
        return F.flatten(F.transform(file_lines(text), space_or_dot_lower_tokens))
    per_file = {
        "word_or_number": word_or_number_tokens,
        "whole_word": whole_word_tokens,
        "letter_run": letter_run_tokens,
        "long_letter_run": long_letter_run_tokens,
        "digit_run": digit_run_tokens,
        "space_or_dot_case": space_or_dot_case_tokens,
    }
    if mode not in per_file:
        raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
    return per_file[mode](text)


def adjacent_pairs(tokens: Column, skip_last: bool = False) -> Column:
    """``array<struct<w1, w2>>`` of consecutive tokens; ``skip_last`` loses the final pair.

    Built from two slices of the array, so short arrays simply give an empty result. The array is
    bound to a variable first: otherwise each of its four uses would cut the text into tokens anew.
    """
    def pairs(found: Column) -> Column:
        length = F.greatest(F.size(found) - (2 if skip_last else 1), F.lit(0))
        return F.zip_with(
            F.slice(found, 1, length),
            F.slice(found, 2, length),
            lambda a, b: F.struct(a.alias("w1"), b.alias("w2")),
        )

    return F.get(F.transform(F.array(tokens), pairs), 0)


def is_number_word(w1: Column, w2: Column) -> Column:
    """A pair of a token made only of digits 0-9 followed by one made only of letters a-z."""
    return w1.rlike(ONLY_DIGITS) & w2.rlike(ONLY_LETTERS)
