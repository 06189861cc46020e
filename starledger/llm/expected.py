"""DuckDB reference queries for selected corpus jobs. They share no code with the operators."""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, digest AS text_sha256
FROM digests WINDOW copies AS (PARTITION BY digest)
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 35 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (
    SELECT doc_id, place, word, whole AND count(*) OVER (PARTITION BY run) > 1 AS repeated
    FROM windows
),
judged AS (
    SELECT *,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""
