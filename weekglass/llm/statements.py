"""Brute-force DuckDB SQL reference implementations of two queries, used by the tests to verify their results."""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON reached.other_id = links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS own FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead = 50 AS whole, md5(array_to_string(list(word) OVER ahead, ' ')) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT *, whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
