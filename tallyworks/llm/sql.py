"""Reference queries for testing the corpus reports that can be expressed in plain DuckDB SQL."""

_WORDS_CTE = r"""
words AS (
  SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
  FROM documents
)"""

# The isolation forest filter is not covered here; it is tested against held-out labels.
RULE_STATISTICS = rf"""
WITH {_WORDS_CTE},
windows AS (SELECT doc_id, i, w[i:i + 4] AS five FROM words, range(1, len(w) - 3) AS starts(i)),
repeated AS (SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id),
lined AS (
  SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM words
)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       len(w) < 10 OR 100 * coalesce(n, 0) > 20 * len(w) AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS place FROM scored)
SELECT query_id, place::INTEGER AS rank, vec_id, score FROM ranked WHERE place <= 5
"""

PASSAGES_REMOVED = f"""
WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words),
windows AS (
  SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS passage FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
  QUALIFY count(*) OVER ahead = 13
),
repeated AS (SELECT doc_id, i FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
covered AS (SELECT DISTINCT doc_id, i + step AS i FROM repeated, range(13) AS steps(step)),
kept AS (
  SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS rest
  FROM placed ANTI JOIN covered USING (doc_id, i) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""
