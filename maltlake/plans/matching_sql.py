"""DuckDB reference queries for the matching plans, using brute-force comparison of all candidate pairs."""

from maltlake.operators.dedup import CONTACT_FIELDS
from maltlake.plans.shared_sql import GROUP, IDENTIFIABLE_RECORDS, distance_m, folded

DUPLICATE_SURVIVOR_MAP = f"""
WITH {IDENTIFIABLE_RECORDS}
SELECT record_id, batch, completeness,
       first(record_id) OVER best_first AS survivor_record_id,
       first(completeness) OVER best_first AS survivor_completeness
FROM identifiable
WINDOW best_first AS (PARTITION BY batch, name, {GROUP} ORDER BY completeness DESC, record_id)
QUALIFY record_id <> survivor_record_id
"""

MERGE_DUPLICATE_FIELDS = f"""
WITH {IDENTIFIABLE_RECORDS}
SELECT batch, name, {GROUP}, first(record_id ORDER BY filled DESC, record_id) AS record_id, count(*) AS copies,
       {", ".join(f"any_value({field} ORDER BY filled DESC, record_id) AS {field}" for field in CONTACT_FIELDS)}
FROM (SELECT *, list_count([{", ".join(CONTACT_FIELDS)}]) AS filled FROM identifiable)
GROUP BY ALL
"""

NEAR_DUPLICATE_NAMES = """
WITH names AS (
    SELECT *, list_distinct([substr(lower(name), start, 3) FOR start IN range(1, length(lower(name)) - 1)]) AS trigrams
    FROM (SELECT DISTINCT country, state, city, name FROM silver_fact)
),
pairs AS (
    SELECT country, state, city, a.name AS name_a, b.name AS name_b,
           len(list_intersect(a.trigrams, b.trigrams)) AS shared, len(a.trigrams) + len(b.trigrams) AS sizes
    FROM names AS a JOIN names AS b USING (country, state, city) WHERE a.name < b.name
)
SELECT * EXCLUDE (shared, sizes), shared / (sizes - shared) AS similarity
FROM pairs WHERE shared > 0 AND 5 * shared >= 4 * (sizes - shared)
"""

NEARBY_DUPLICATE_SITES = f"""
WITH points AS MATERIALIZED (
    SELECT DISTINCT batch, id, latitude, longitude FROM silver_fact
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)
SELECT a.batch, a.id AS id_a, b.id AS id_b, min({distance_m("a", "b")}) AS distance_m
FROM points AS a JOIN points AS b ON a.batch = b.batch AND a.id < b.id AND abs(a.latitude - b.latitude) < 0.001
GROUP BY ALL HAVING distance_m <= 50
"""

STABLE_BREWERY_KEYS = f"""
WITH RECURSIVE {IDENTIFIABLE_RECORDS},
links AS (
    SELECT record_id, min(record_id) OVER (PARTITION BY id) AS other FROM brewery_records WHERE id <> ''
    UNION SELECT record_id, min(record_id) OVER (PARTITION BY name, {GROUP}) FROM identifiable
),
edges AS MATERIALIZED (FROM links UNION SELECT other, record_id FROM links),
reach AS (
    SELECT record_id, record_id AS origin
    FROM brewery_records ANTI JOIN (FROM links WHERE other < record_id) USING (record_id)
    UNION SELECT other, origin FROM reach JOIN edges USING (record_id) WHERE origin < other
)
SELECT record_id, min(origin) AS brewery_key, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY record_id
"""

SUGGEST_CITY_MAPPINGS = f"""
WITH unmapped AS (
    SELECT *, {folded("city")} AS form
    FROM (SELECT city, count(*) AS records FROM brewery_records ANTI JOIN dim_city USING (city) GROUP BY city)
    WHERE city IS NOT NULL
),
known AS MATERIALIZED (SELECT city AS matched_city, city_norm, {folded("city")} AS known_form FROM dim_city),
candidates AS (
    SELECT city, matched_city, city_norm, levenshtein(form, known_form)::INT AS distance
    FROM unmapped, known WHERE form <> '' AND known_form <> '' AND distance <= 1
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY distance, matched_city) = 1
)
SELECT city, records, matched_city, city_norm, distance FROM unmapped LEFT JOIN candidates USING (city)
"""
