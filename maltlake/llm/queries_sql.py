"""Brute-force DuckDB reference implementations of the queries, covering the parts that SQL can express."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

# Water-filling allocation: sources saturate in order of their cap-to-weight ratio. The final level is the maximum
# of the candidate levels computed for each number of saturated sources.
MIX_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 2], ' ')
        FOR place IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reach(origin, doc_id) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT origin, partner FROM reach JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT origin AS doc_id, min(reach.doc_id) AS component_id FROM reach GROUP BY origin) USING (doc_id)
"""

# A space is the end-token sentinel, since it cannot be a word. DuckDB has no crc32, so the caller must register one.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out FROM documents)
),
counts AS (SELECT token, count(*) AS count FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(count) AS n_known,
       (SELECT sum(count)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(count, 0) + 0.1) / (SELECT sum(count) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

NAMED_LICENSES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
places AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER reading = 'public' AND lead(word, 2) OVER reading = 'license'
                THEN 'gpl' END AS label
    FROM (SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""

_FINITE_VECTORS_CTE = """
finite AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)"""

EXACT_NEAREST_NEIGHBOURS = f"""
WITH {_FINITE_VECTORS_CTE}, vectors AS (FROM finite WHERE len([x FOR x IN vector IF x <> 0]) > 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.vector, other.vector) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 100 = 0
)
QUALIFY rank <= 10
"""

TOP_INNER_PRODUCTS = f"""
WITH {_FINITE_VECTORS_CTE}, vectors AS (SELECT vec_id, [floor(256 * x) FOR x IN vector] AS vector FROM finite)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""
