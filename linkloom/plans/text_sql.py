"""DuckDB SQL reference queries for :mod:`linkloom.plans.text`."""

from linkloom.plans.inputs_sql import TOKENIZE_TEMPLATE, build_rank_iterations_sql

_WORDS_EXPR = TOKENIZE_TEMPLATE.format("line")
_OCCURRENCES_SUBQUERY = (
    f"(SELECT file_name, unnest({_WORDS_EXPR}) AS word FROM text_lines)"
)

WORD_COUNTS = f"SELECT word, count(*) AS n FROM {_OCCURRENCES_SUBQUERY} GROUP BY word"

WORD_COUNT_LINES = (
    f"SELECT word, n, '(' || word || ',' || n || ')' AS line FROM ({WORD_COUNTS})"
)

LINE_COUNTS = "SELECT count(*) AS lines, count(*) FILTER (line = '') AS blank_lines FROM text_lines"

BLANK_AND_WRITTEN_LINES = f"""
SELECT blank_lines, lines - blank_lines AS written_lines FROM ({LINE_COUNTS})"""

BLANK_SHARES = """
SELECT file_name, count(*) AS lines, count(*) FILTER (line = '') AS blank_lines,
       blank_lines / lines AS blank_share
FROM text_lines GROUP BY file_name"""

FILE_PROFILES = f"""
SELECT file_name, lines, blank_lines, count(word) AS words, count(DISTINCT word) AS distinct_words,
       count(word) // nullif(lines - blank_lines, 0) AS mean_words
FROM ({BLANK_SHARES}) LEFT JOIN {_OCCURRENCES_SUBQUERY} USING (file_name)
GROUP BY file_name, lines, blank_lines"""

TOP_WORDS_PER_FILE = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word)::INT AS place,
       word, n
FROM (SELECT file_name, word, count(*) AS n FROM {_OCCURRENCES_SUBQUERY} GROUP BY ALL)
QUALIFY place <= 10"""

WORD_RANKS = f"""
WITH followers AS MATERIALIZED (
    SELECT unnest(words) AS src, unnest(words[2:]) AS dst
    FROM (SELECT {_WORDS_EXPR} AS words FROM text_lines)),
links AS (SELECT src, dst, count(*) AS weight FROM followers WHERE dst IS NOT NULL GROUP BY ALL),
{build_rank_iterations_sql("(SELECT DISTINCT src AS id FROM followers)")}
SELECT id AS word, rank FROM ranks_10"""
