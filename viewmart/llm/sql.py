"""DuckDB equivalents of the corpus queries, limited to the columns that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes, if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""

SECRET_COUNTS_SQL = """
WITH matches AS (
    SELECT doc_id,
        regexp_extract_all(
            coalesce(text, ''), '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) AS assigned,
        regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT doc_id,
    len([found FOR found IN assigned IF length(found) >= 8]) AS n_assign,
    len([found FOR found IN access_keys IF length(found) >= 16]) AS n_access,
    len([found FOR found IN hex_runs IF length(found) >= 32]) AS n_hex
FROM matches
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 3], ' ') FOR n IN generate_series(1, greatest(len(words) - 3, 1))]) AS run
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS root FROM documents UNION SELECT other, root FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(root) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

HARD_NEGATIVES_SQL = """
WITH quantised AS (
    SELECT vec_id, label, [floor(256 * component::DOUBLE) FOR component IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([1 FOR component IN embedding IF isfinite(component)]) = len(embedding)
),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM quantised AS anchor JOIN quantised AS other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY negative.score DESC, negative.vec_id)::INT AS rank,
    negative.vec_id AS negative_id, positive.score AS positive_score, negative.score AS negative_score
FROM positives AS positive JOIN scored AS negative USING (anchor_id)
WHERE NOT negative.is_alike AND 100 * negative.score BETWEEN 50 * positive.score AND 95 * positive.score
QUALIFY rank <= 3
"""
