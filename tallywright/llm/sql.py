"""DuckDB reference queries for the corpus job columns that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASED_DOCS = """(SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz') AS text FROM documents)"""

TEXT_METRICS = rf"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
    list_filter(string_split(coalesce(text, ''), chr(10)),
      lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM documents
), windows AS (
  SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
    unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS five
  FROM split
), repeats AS (
  SELECT doc_id, count(DISTINCT start + step) AS n
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) steps(step)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
  coalesce(length(array_to_string(words, '')), 0) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(n, 0) AS n_repeat_words,
  n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)"""

SIMILAR_DOCUMENT_PAIRS = f"""
WITH shingles AS (
  SELECT DISTINCT doc_id,
    unnest(list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: words[i:i + 2])) AS three
  FROM (SELECT doc_id, {_WORDS} AS words FROM {_LOWERCASED_DOCS}) WHERE len(words) > 0
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles)
SELECT a.doc_id AS one, b.doc_id AS other
FROM sized a JOIN sized b ON a.three = b.three AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id, a.n, b.n
HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))"""
