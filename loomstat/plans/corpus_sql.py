"""Reference SQL for the corpus jobs, written for DuckDB over the raw ``wiki_files`` table.

Each constant states, in plain SQL over one machine, what the matching Spark job returns;
the tests run both and compare. They are specifications, not the jobs: the jobs are the
DataFrame plans in :mod:`loomstat.plans.corpus`.
"""

# --- building blocks -----------------------------------------------------------------------

_FILES = "SELECT DISTINCT file_id, shard, path, text FROM wiki_files"
_LINES = (
    "CASE WHEN text = '' THEN []::VARCHAR[] "
    "ELSE string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END"
)
_SPACE_LINE = (
    "CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(l, ' '), ' ') END"
)
_SPACE_TOKENS = f"flatten(list_transform({_LINES}, lambda l: {_SPACE_LINE}))"
_CLEANED = "lower(translate(text, '!?.,', '    '))"
_WHOLE_WORDS = f"list_filter(regexp_extract_all({_CLEANED}, '[\\p{{L}}\\p{{Nd}}_]+'), lambda x: regexp_full_match(x, '[a-z]+'))"
_WORD_OR_NUMBER = (
    f"list_filter(string_split_regex({_CLEANED}, '[ \\t\\n\\x0B\\f\\r]+'), "
    "lambda x: regexp_full_match(x, '[a-z]{5,25}|[0-9]{2,12}'))"
)
_LETTER_RUNS = "regexp_extract_all(lower(text), '[a-z]+')"
_LONG_LETTER_RUNS = "regexp_extract_all(lower(text), '[a-z]{5,25}')"
_DIGIT_RUNS = "regexp_extract_all(text, '[0-9]{2,12}')"


def _split_trailing(expr: str, cls: str) -> str:
    stripped = f"regexp_replace({expr}, '{cls}+$', '')"
    return (
        f"CASE WHEN {expr} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split_regex({stripped}, '{cls}+') END"
    )


_DOT_LOWER_LINE = _split_trailing("lower(l)", "[ \\t\\x0B\\f.]")
_DOT_CASE_FILE = _split_trailing("text", "[ \\t\\n\\x0B\\f\\r.]")


def _pairs(lst: str) -> str:
    return f"list_transform(generate_series(2, len({lst})), lambda i: {{'w1': {lst}[i - 1], 'w2': {lst}[i]}})"


def _count(tokens: str, by: str = "") -> str:
    keep = f"{by}, " if by else ""
    return (
        f"SELECT {keep}token, count(*)::BIGINT AS n FROM "
        f"(SELECT {keep}unnest({tokens}) AS token FROM ({_FILES})) GROUP BY {keep}token"
    )


def _count_pairs(tokens: str, by: str = "") -> str:
    keep = f"{by}, " if by else ""
    return (
        f"SELECT {keep}p.w1 AS w1, p.w2 AS w2, count(*)::BIGINT AS n FROM "
        f"(SELECT {keep}unnest({_pairs('t')}) AS p FROM (SELECT {keep}{tokens} AS t FROM ({_FILES}))) GROUP BY ALL"
    )


def _band(counts: str, centre: int = 1000, radius: int = 10) -> str:
    return f"SELECT * FROM ({counts}) WHERE abs(n - {centre}) < {radius}"


def _top(counts: str, keys: str, k: int = 100) -> str:
    order = ", ".join(f"{c} ASC" for c in keys.split(", "))
    return (
        f"SELECT *, row_number() OVER (ORDER BY n DESC, {order})::INTEGER AS rank FROM ({counts}) "
        f"QUALIFY rank <= {k}"
    )


def _shard_sequence_pairs(tokens: str) -> str:
    seq = (
        f"SELECT shard, flatten(list(t ORDER BY path, file_id)) AS s FROM "
        f"(SELECT shard, path, file_id, {tokens} AS t FROM ({_FILES})) GROUP BY shard"
    )
    return f"SELECT shard, unnest({_pairs('s')}) AS p FROM ({seq})"


# --- jobs ----------------------------------------------------------------------------------

RAW_WORD_COUNT = _count(_SPACE_TOKENS)

RAW_PAIR_COUNT = (
    f"SELECT p.w1 AS w1, p.w2 AS w2, count(*)::BIGINT AS n FROM "
    f"(SELECT unnest({_pairs('t')}) AS p FROM (SELECT {_SPACE_TOKENS} AS t FROM ({_FILES}))) "
    "WHERE p.w1 <> '' GROUP BY ALL"
)

RAW_PAIR_COUNT_JOINED = f"SELECT w1 || ':' || w2 AS pair_key, sum(n)::BIGINT AS n FROM ({RAW_PAIR_COUNT}) GROUP BY 1"

NEIGHBOUR_COUNTS_LONG = (
    "SELECT token, neighbour, count(*)::BIGINT AS n FROM ("
    f"SELECT p.w1 AS token, p.w2 AS neighbour FROM (SELECT unnest({_pairs('t')}) AS p FROM "
    f"(SELECT {_SPACE_LINE} AS t FROM (SELECT unnest({_LINES}) AS l FROM ({_FILES})))) "
    "UNION ALL "
    f"SELECT p.w2 AS token, p.w1 AS neighbour FROM (SELECT unnest({_pairs('t')}) AS p FROM "
    f"(SELECT {_SPACE_LINE} AS t FROM (SELECT unnest({_LINES}) AS l FROM ({_FILES})))) "
    ") GROUP BY ALL"
)

WIDEST_STRIPES = _top(
    f"SELECT token, count(*)::BIGINT AS distinct_neighbours, sum(n)::BIGINT AS neighbour_total, "
    f"count(*)::BIGINT AS n FROM ({NEIGHBOUR_COUNTS_LONG}) GROUP BY token",
    "token",
).replace("SELECT *,", "SELECT token, distinct_neighbours, neighbour_total,")

LONG_WORD_NUMBER_COUNT = _count(_WORD_OR_NUMBER)
WHOLE_WORD_COUNTS = _count(_WHOLE_WORDS)
WORD_BAND_1000 = _band(WHOLE_WORD_COUNTS)
EXACT_COUNT_WORDS = _band(WHOLE_WORD_COUNTS, 1000, 1)
TOP100_WORDS_ASCENDING = _top(WHOLE_WORD_COUNTS, "token")
PAIR_BAND_1000 = _band(_count_pairs(_WHOLE_WORDS))

LETTER_WORD_COUNTS = _count(_LETTER_RUNS)
TOP100_LETTER_WORDS = _top(LETTER_WORD_COUNTS, "token")
LONG_LETTER_RUN_COUNT = _count(_LONG_LETTER_RUNS)
DIGIT_RUN_COUNT = _count(_DIGIT_RUNS)
PER_SHARD_WORD_COUNTS = _count(_LETTER_RUNS, "shard")
LETTER_WORD_BAND = _band(LETTER_WORD_COUNTS)
SHARD_LETTER_WORD_BAND = _band(PER_SHARD_WORD_COUNTS)
TOP_WORDS_PER_SHARD = (
    "SELECT shard, rank, token, n FROM (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY n DESC, token)"
    f"::INTEGER AS rank FROM ({PER_SHARD_WORD_COUNTS})) WHERE rank <= 10"
)
MERGE_LISTED_SHARD_COUNTS = (
    "SELECT token, sum(n)::BIGINT AS n FROM ("
    f"SELECT token, n FROM ({PER_SHARD_WORD_COUNTS}) WHERE shard = 'AA' UNION ALL "
    f"SELECT token, n FROM ({PER_SHARD_WORD_COUNTS}) WHERE shard = 'AB' UNION ALL "
    f"SELECT token, n FROM ({PER_SHARD_WORD_COUNTS}) WHERE shard = 'AA') GROUP BY token"
)

_LINE_DOT_PAIRS = (
    "SELECT shard, {pairs} AS ps FROM (SELECT shard, {tokens} AS t FROM (SELECT shard, unnest({lines}) AS l FROM ({files})))"
)


def _number_word_line_pairs(skip_last: bool, by: str = "") -> str:
    keep = f"{by}, " if by else ""
    n = "len(t) - 1" if skip_last else "len(t)"
    pairs = f"list_transform(generate_series(2, {n}), lambda i: {{'w1': t[i - 1], 'w2': t[i]}})"
    inner = _LINE_DOT_PAIRS.format(pairs=pairs, tokens=_DOT_LOWER_LINE, lines=_LINES, files=_FILES)
    return (
        f"SELECT {keep}p.w1 AS w1, p.w2 AS w2, count(*)::BIGINT AS n FROM (SELECT shard, unnest(ps) AS p FROM ({inner})) "
        "WHERE regexp_full_match(p.w1, '[0-9]+') AND regexp_full_match(p.w2, '[a-z]+') GROUP BY ALL"
    )


NUMBER_WORD_PAIR_COUNTS = _number_word_line_pairs(False)
TOP100_NUMBER_WORD_PAIRS = _top(_number_word_line_pairs(True), "w1, w2")

_LETTER_SHARD_PAIRS = (
    f"SELECT p.w1 AS w1, p.w2 AS w2, count(*)::BIGINT AS n FROM ({_shard_sequence_pairs(_LETTER_RUNS)}) GROUP BY ALL"
)
SOURCE_PAIR_BAND = _band(_LETTER_SHARD_PAIRS)
TOP100_LETTER_PAIRS = _top(_LETTER_SHARD_PAIRS, "w1, w2")
SOURCE_NUMBER_WORD_PAIR_COUNTS = (
    f"SELECT p.w1 AS w1, p.w2 AS w2, count(*)::BIGINT AS n FROM ({_shard_sequence_pairs(_DOT_CASE_FILE)}) "
    "WHERE regexp_full_match(p.w1, '[0-9]+') AND regexp_full_match(p.w2, '[a-z]+') GROUP BY ALL"
)
FIRST100_NUMBER_WORD_PAIRS = f"SELECT * FROM ({SOURCE_NUMBER_WORD_PAIR_COUNTS}) ORDER BY w1, w2 LIMIT 100"

CORPUS_LINES = (
    "SELECT file_id, shard, (generate_subscripts(ls, 1) - 1)::INTEGER AS line_no, unnest(ls) AS line "
    f"FROM (SELECT file_id, shard, {_LINES} AS ls FROM ({_FILES}))"
)

INGEST_WIKI_FILES = (
    "SELECT DISTINCT file_id, shard, path, text, landed_at, length(text)::BIGINT AS n_chars FROM wiki_files"
)

_SHARDS = "SELECT shard, row_number() OVER (ORDER BY shard)::INTEGER AS k FROM (SELECT DISTINCT shard FROM wiki_files)"

SHARD_CORPUS_PROFILE = (
    "SELECT f.shard, f.files, f.empty_files, f.lines, f.chars, f.bytes, "
    "coalesce(w.words, 0)::BIGINT AS words, coalesce(w.distinct_words, 0)::BIGINT AS distinct_words FROM "
    f"(SELECT shard, count(*)::BIGINT AS files, count(*) FILTER (WHERE text = '')::BIGINT AS empty_files, "
    f"sum(len({_LINES}))::BIGINT AS lines, sum(length(text))::BIGINT AS chars, "
    f"sum(octet_length(encode(text)))::BIGINT AS bytes FROM ({_FILES}) GROUP BY shard) f "
    f"LEFT JOIN (SELECT shard, sum(n)::BIGINT AS words, count(*)::BIGINT AS distinct_words "
    f"FROM ({PER_SHARD_WORD_COUNTS}) GROUP BY shard) w ON f.shard = w.shard"
)

VOCABULARY_GROWTH = (
    "SELECT s.k AS prefix_size, s.shard AS last_shard, "
    f"(SELECT coalesce(sum(c.n), 0) FROM ({PER_SHARD_WORD_COUNTS}) c JOIN ({_SHARDS}) x ON c.shard = x.shard "
    "WHERE x.k <= s.k)::BIGINT AS words, "
    f"(SELECT count(DISTINCT c.token) FROM ({PER_SHARD_WORD_COUNTS}) c JOIN ({_SHARDS}) x ON c.shard = x.shard "
    "WHERE x.k <= s.k)::BIGINT AS distinct_words "
    f"FROM ({_SHARDS}) s"
)

_WHOLE_PER_SHARD = _count(_WHOLE_WORDS, "shard")
CUMULATIVE_WORD_BAND = (
    "SELECT s.shard AS last_shard, c.token, sum(c.n)::BIGINT AS n "
    f"FROM ({_SHARDS}) s JOIN ({_SHARDS}) x ON x.k <= s.k JOIN ({_WHOLE_PER_SHARD}) c ON c.shard = x.shard "
    "GROUP BY s.shard, c.token HAVING abs(sum(c.n) - 1000) < 10"
)
_WHOLE_PAIRS_PER_SHARD = _count_pairs(_WHOLE_WORDS, "shard")
CUMULATIVE_PAIR_BAND = (
    "SELECT s.shard AS last_shard, c.w1, c.w2, sum(c.n)::BIGINT AS n "
    f"FROM ({_SHARDS}) s JOIN ({_SHARDS}) x ON x.k <= s.k JOIN ({_WHOLE_PAIRS_PER_SHARD}) c ON c.shard = x.shard "
    "GROUP BY s.shard, c.w1, c.w2 HAVING abs(sum(c.n) - 1000) < 10"
)


def _top_of_prefixes(job: str, token: str, keys: str, per_shard: str) -> str:
    return (
        f"SELECT '{job}' AS job, last_shard, rank, {token} AS token, n FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY last_shard ORDER BY n DESC, {keys})::INTEGER AS rank FROM ("
        f"SELECT s.shard AS last_shard, {keys}, sum(c.n)::BIGINT AS n "
        f"FROM ({_SHARDS}) s JOIN ({_SHARDS}) x ON x.k <= s.k JOIN ({per_shard}) c ON c.shard = x.shard GROUP BY ALL)) WHERE rank <= 100"
    )


_NUMBER_WORDS_PER_SHARD = _number_word_line_pairs(True, "shard")
CUMULATIVE_TOP100 = (
    _top_of_prefixes("top100_words", "token", "token", _WHOLE_PER_SHARD)
    + " UNION ALL "
    + _top_of_prefixes("top100_number_word_pairs", "w1 || ':' || w2", "w1, w2", _NUMBER_WORDS_PER_SHARD)
)


def _mode(name: str, tokens: str) -> str:
    return f"SELECT '{name}' AS mode, unnest({tokens}) AS token FROM ({_FILES})"


_DOT_LOWER_FILE = f"flatten(list_transform({_LINES}, lambda l: {_DOT_LOWER_LINE}))"
SQL_TOKEN_COUNTS = (
    "SELECT mode, token, count(*)::BIGINT AS n FROM ("
    + " UNION ALL ".join(
        _mode(m, t)
        for m, t in (
            ("space", _SPACE_TOKENS),
            ("word_or_number", _WORD_OR_NUMBER),
            ("whole_word", _WHOLE_WORDS),
            ("letter_run", _LETTER_RUNS),
            ("long_letter_run", _LONG_LETTER_RUNS),
            ("digit_run", _DIGIT_RUNS),
            ("space_or_dot_lower", _DOT_LOWER_FILE),
            ("space_or_dot_case", _DOT_CASE_FILE),
        )
    )
    + ") GROUP BY mode, token"
)
TOKENIZER_MODE_SUMMARY = (
    f"SELECT mode, sum(n)::BIGINT AS tokens, count(*)::BIGINT AS distinct_tokens FROM ({SQL_TOKEN_COUNTS}) GROUP BY mode"
)

_DAILY = (
    "SELECT day, token, count(*)::BIGINT AS n FROM (SELECT landed_at::DATE AS day, "
    f"unnest({_LETTER_RUNS}) AS token FROM (SELECT DISTINCT file_id, text, landed_at FROM wiki_files)) GROUP BY ALL"
)
WORD_TRENDS = (
    f"WITH d AS ({_DAILY}), t AS (SELECT day, sum(n) AS total FROM d GROUP BY day), "
    "p AS (SELECT a.day, a.token, a.n, coalesce(sum(b.n), 0) AS before FROM d a LEFT JOIN d b "
    "ON b.token = a.token AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL) "
    "SELECT p.day, p.token, p.n, (p.before / 7)::DOUBLE AS mean_before, CASE WHEN p.before > 0 THEN (p.n / t.total) / "
    "(p.before / (SELECT sum(x.total) FROM t x WHERE x.day BETWEEN p.day - 7 AND p.day - 1)) END::DOUBLE AS lift FROM p JOIN t ON t.day = p.day"
)

_ARTICLE_WORDS = _WHOLE_WORDS.replace("text", f"array_to_string(list_filter({_LINES}, lambda l: NOT starts_with(l, '<doc ') AND l <> '</doc>'), chr(10))")
FREQUENT_PHRASES = (
    f"WITH w AS (SELECT file_id, unnest(t) AS word, generate_subscripts(t, 1) AS i FROM (SELECT file_id, {_ARTICLE_WORDS} AS t FROM ({_FILES}))), "
    "p AS (SELECT word, lead(word, 1) OVER o AS b, lead(word, 2) OVER o AS c, lead(word, 3) OVER o AS d, lead(word, 4) OVER o AS e "
    "FROM w WINDOW o AS (PARTITION BY file_id ORDER BY i)) "
    + " UNION ALL ".join(
        f"SELECT {phrase} AS phrase, {words} AS words, count(*)::BIGINT AS n FROM p GROUP BY 1 HAVING phrase IS NOT NULL AND count(*) >= 10"
        for words, phrase in ((3, "word || ' ' || b || ' ' || c"), (4, "word || ' ' || b || ' ' || c || ' ' || d"), (5, "word || ' ' || b || ' ' || c || ' ' || d || ' ' || e"))
    )
)

STREAMING_SHARD_ARRIVALS = (
    "SELECT shard, date_trunc('hour', landed_at) AS window_start, count(*)::BIGINT AS files, "
    "sum(strlen(text))::BIGINT AS bytes FROM (SELECT DISTINCT file_id, shard, text, landed_at FROM wiki_files) "
    "GROUP BY ALL"
)

QUERIES = {
    "raw_word_count": RAW_WORD_COUNT,
    "raw_pair_count": RAW_PAIR_COUNT,
    "raw_pair_count_joined": RAW_PAIR_COUNT_JOINED,
    "neighbour_counts_long": NEIGHBOUR_COUNTS_LONG,
    "widest_stripes": WIDEST_STRIPES,
    "long_word_number_count": LONG_WORD_NUMBER_COUNT,
    "word_band_1000": WORD_BAND_1000,
    "exact_count_words": EXACT_COUNT_WORDS,
    "top100_words_ascending": TOP100_WORDS_ASCENDING,
    "pair_band_1000": PAIR_BAND_1000,
    "top100_letter_words": TOP100_LETTER_WORDS,
    "long_letter_run_count": LONG_LETTER_RUN_COUNT,
    "digit_run_count": DIGIT_RUN_COUNT,
    "per_shard_word_counts": PER_SHARD_WORD_COUNTS,
    "letter_word_band": LETTER_WORD_BAND,
    "shard_letter_word_band": SHARD_LETTER_WORD_BAND,
    "top_words_per_shard": TOP_WORDS_PER_SHARD,
    "merge_listed_shard_counts": MERGE_LISTED_SHARD_COUNTS,
    "number_word_pair_counts": NUMBER_WORD_PAIR_COUNTS,
    "top100_number_word_pairs": TOP100_NUMBER_WORD_PAIRS,
    "source_pair_band": SOURCE_PAIR_BAND,
    "top100_letter_pairs": TOP100_LETTER_PAIRS,
    "source_number_word_pair_counts": SOURCE_NUMBER_WORD_PAIR_COUNTS,
    "first100_number_word_pairs": FIRST100_NUMBER_WORD_PAIRS,
    "corpus_lines": CORPUS_LINES,
    "ingest_wiki_files": INGEST_WIKI_FILES,
    "shard_corpus_profile": SHARD_CORPUS_PROFILE,
    "vocabulary_growth": VOCABULARY_GROWTH,
    "cumulative_word_band": CUMULATIVE_WORD_BAND,
    "cumulative_pair_band": CUMULATIVE_PAIR_BAND,
    "cumulative_top100": CUMULATIVE_TOP100,
    "sql_token_counts": SQL_TOKEN_COUNTS,
    "tokenizer_mode_summary": TOKENIZER_MODE_SUMMARY,
    "incremental_word_counts": LETTER_WORD_COUNTS,
}
