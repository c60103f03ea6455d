"""Reference SQL for the text jobs, written for DuckDB over a ``text_lines`` view.

Each constant is named for what it computes; tests compare them with the
Spark plans row for row.
"""

# Tokens: maximal runs of characters other than space, tab, LF, CR and form feed.
_TOKENS = """
toks AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS t
  FROM text_lines),
words AS (SELECT unnest(t) AS word FROM toks),
wc AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY word)"""

WORD_COUNT_SQL = "WITH " + _TOKENS + " SELECT word, count FROM wc"

TOKENIZE_SQL = (
    "WITH " + _TOKENS
    + " SELECT CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word FROM toks"
)

TOP_WORDS_SQL = (
    "WITH " + _TOKENS
    + " SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count"
    " FROM wc ORDER BY count DESC, word ASC LIMIT 100"
)

WORD_TOTALS_SQL = (
    "WITH " + _TOKENS
    + " SELECT (SELECT CAST(count(*) AS BIGINT) FROM text_lines) AS lines,"
    " (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM wc) AS tokens,"
    " (SELECT CAST(count(*) AS BIGINT) FROM wc) AS distinct_words"
)
