"""Brute-force DuckDB reference query for ranked search, which scores every document to get exact results."""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

RANKED_SEARCH_SQL = f"""
WITH occurrences AS (
    SELECT doc_id, {_TERMS_SQL} AS term FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM occurrences
    GROUP BY doc_id, term
), impacts AS (
    SELECT doc_id, term,
           CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1))) AS BIGINT)
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms))) AS impact
    FROM postings, (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM occurrences)
), scores AS (
    SELECT item_id, doc_id, CAST(sum(impact) AS BIGINT) AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN impacts USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
