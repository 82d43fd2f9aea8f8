"""Simple DuckDB reference queries that the tests compare with the output of the text queries."""

_WORDS_EXPR = """
CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END
"""

LINES_CONTAINING_TERM = (
    "SELECT line_id, file_name, line FROM note_lines WHERE contains(line, 'Java')"
)

TERM_LINE_COUNTS = """
SELECT 'Java' AS term, count(*) AS line_count FROM note_lines WHERE contains(line, 'Java')
UNION ALL
SELECT 'the', count(*) FROM note_lines WHERE contains(line, 'the')
"""

TEXT_SUMMARY = f"""
SELECT count(*) AS line_count, arg_min(line, line_id) AS first_line,
       count(*) FILTER (contains(line, 'Java')) AS java_lines, max(len({_WORDS_EXPR}))::INTEGER AS max_words
FROM note_lines
"""

LINE_SUMMARY = f"SELECT line_count, first_line FROM ({TEXT_SUMMARY})"

MAX_WORDS_PER_LINE = f"SELECT max_words FROM ({TEXT_SUMMARY})"

NUMBERED_LINES = (
    "SELECT row_number() OVER (ORDER BY line_id) AS line_id, line FROM note_lines"
)

WORDS_PER_LINE = (
    f"SELECT line_id, file_name, len({_WORDS_EXPR})::INTEGER AS words FROM note_lines"
)

WORD_OCCURRENCES = f"SELECT line_id, unnest({_WORDS_EXPR}) AS word FROM note_lines"

WORD_COUNTS = (
    f"SELECT word, count(*) AS occurrences FROM ({WORD_OCCURRENCES}) GROUP BY word"
)

WORD_COUNT_LOOKUP = f"""
WITH counts AS ({WORD_COUNTS})
SELECT 'by_word' AS lookup, * FROM counts WHERE word = 'Java'
UNION ALL SELECT 'by_count', * FROM counts WHERE occurrences = 3
UNION ALL SELECT 'either', * FROM counts WHERE word = 'Java' OR occurrences = 2
"""

WORD_REPORTS = f"""
SELECT 'term_lines' AS report, term AS name, line_count AS figure FROM ({TERM_LINE_COUNTS})
UNION ALL
SELECT 'word_counts', * FROM ({WORD_COUNTS})
"""
