"""Reference DuckDB SQL for the exact corpus queries, run against views of the corpus tables."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS (
    SELECT vec_id, generate_subscripts(vector, 1) AS axis, unnest(vector) AS x
    FROM vectors
    WHERE list_sum([x * x FOR x IN vector]) < 9.2e18
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        sum(asked.x::BIGINT * other.x::BIGINT)::BIGINT AS score
    FROM components asked JOIN components other USING (axis)
    WHERE asked.vec_id % 50 = 0 AND asked.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words,
        least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, width, words[start : start + width - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)
), texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), places AS (
    SELECT doc_id, place, word, list(word) OVER onwards AS ahead
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM places JOIN windows ON word = passage[1] AND ahead[1 : width] = passage
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, {_WHITESPACE_WORDS} AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, list(word) OVER onwards AS shingle
    FROM places
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY len(shingle) = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n_common
    FROM shingles one JOIN shingles other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n_common >= 75 * (one.n_shingles + other.n_shingles - n_common)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
)
SELECT doc_id, n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
