"""DuckDB equivalents of the corpus queries that can be expressed in SQL, using plain joins."""

from string import ascii_lowercase, ascii_uppercase


def _words(table: str, key: str, pattern: str) -> str:
    """Build SQL returning one row per word, with its 1-based position and its text's word count."""
    lowered = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
    SELECT {key}, row, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM (SELECT {key}, row_number() OVER () AS row,
                 regexp_extract_all({lowered}, '{pattern}') AS words FROM {table})"""


def _ngram_sql(width: str, partition_by: str = "row") -> str:
    return f"""string_agg(word, ' ') OVER (PARTITION BY {partition_by} ORDER BY place
                                           ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING)"""


_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DEDUP = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, {_ngram_sql("5")} AS shingle
    FROM ({_words("documents", "doc_id", _NON_WHITESPACE_PATTERN)}) QUALIFY place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle) GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = component_id AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""

DECONTAMINATION = f"""
WITH docs AS ({_words("documents", "doc_id", _WORD_PATTERN)}),
windows AS (
    SELECT item_id::VARCHAR AS item, least(n_words, 13) AS width, {_ngram_sql("13")} AS run
    FROM ({_words("benchmark", "item_id", _WORD_PATTERN)}) QUALIFY place <= greatest(n_words - 12, 1)),
runs AS (
    SELECT doc_id, place, width, {_ngram_sql("width", "row, width")} AS run
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM runs JOIN windows USING (width, run)),
sizes AS (
    SELECT doc_id, count(word) AS n_words FROM documents LEFT JOIN docs USING (doc_id) GROUP BY 1)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
