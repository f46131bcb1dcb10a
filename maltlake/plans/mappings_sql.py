"""DuckDB reference queries for the mapping plans."""

from maltlake.model import DIMENSIONS, IDENTITY_FIELDS
from maltlake.plans.shared_sql import (
    GROUP,
    IS_IDENTIFIABLE,
    JOIN_MAPPINGS,
    UPSERTED_ENTRIES,
    MAPPED_GROUP,
    RAW_RECORDS,
    STORED_ENTRIES,
    LATEST_UPDATES,
    folded,
    spellings_cte,
)

NORMALIZE_NAMES = f"""
SELECT record_id, {", ".join(f"{folded(column)} AS {column}_norm" for column in IDENTITY_FIELDS)} FROM brewery_records
"""

UPDATE_DIMENSIONS = f"WITH {RAW_RECORDS}, {STORED_ENTRIES}, {spellings_cte('day_records')} {UPSERTED_ENTRIES}"

UPSERT_MAPPINGS = f"""
WITH {STORED_ENTRIES}, {LATEST_UPDATES}
SELECT dimension, original, coalesce(winners.normalized, stored.normalized) AS normalized,
       CASE WHEN stored.normalized IS NULL THEN 'inserted'
            WHEN stored.normalized <> winners.normalized THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored FULL JOIN winners USING (dimension, original)
"""

_CORRECTED_GROUP = ", ".join(
    f"coalesce((SELECT normalized FROM winners WHERE dimension = '{column}' AND original = record.{column}),"
    f" {column}_norm) AS {column}"
    for column in DIMENSIONS
)

APPLY_MAPPING_CORRECTIONS = f"""
WITH {LATEST_UPDATES},
record AS (FROM brewery_records {JOIN_MAPPINGS}),
before AS (FROM (SELECT record_id, batch, name, {MAPPED_GROUP} FROM record) WHERE {IS_IDENTIFIABLE}),
after AS (FROM (SELECT record_id, batch, name, {_CORRECTED_GROUP} FROM record) WHERE {IS_IDENTIFIABLE})
SELECT batch, {GROUP}, count(DISTINCT name) FILTER (NOT is_new) AS old_count,
       count(DISTINCT name) FILTER (is_new) AS new_count,
       count(*) FILTER (record_id NOT IN (SELECT record_id FROM before)) AS recovered
FROM (SELECT *, false AS is_new FROM before UNION ALL SELECT *, true FROM after)
GROUP BY batch, {GROUP}
"""

CUSTOM_NORMALIZER_MAPPING = r"""
SELECT city, coalesce(new_value, city_norm) AS city_norm
FROM dim_city FULL JOIN (
    SELECT DISTINCT city,
           regexp_replace(city, '^[\pZ\s\v\x85]+|[\pZ\s\v\x85]+$', '', 'g')
               .replace('İ', 'I' || chr(775)).lower().replace(' ', '_') AS new_value
    FROM brewery_records WHERE city IS NOT NULL
) USING (city)
"""

LOOKUP_DIMENSIONS = f"SELECT record_id, batch, name, {MAPPED_GROUP} FROM brewery_records {JOIN_MAPPINGS}"

AUDIT_DIMENSION_MISSES = f"""
SELECT batch, count(*) AS records,
       {", ".join(f"count(*) - count({column}_norm) AS miss_{column}" for column in DIMENSIONS)},
       count(*) - count(country_norm || state_norm || city_norm || brewery_type_norm) AS records_with_miss,
       records_with_miss > 0 AS warn
FROM brewery_records {JOIN_MAPPINGS} GROUP BY batch
"""

LIST_UNMAPPED_VALUES = f"""
WITH {STORED_ENTRIES}, {spellings_cte("brewery_records")}
SELECT dimension, original, count(*) AS records, min(batch) AS first_batch, max(batch) AS last_batch
FROM spellings ANTI JOIN stored USING (dimension, original) GROUP BY ALL
"""

LIST_STALE_MAPPINGS = f"""
WITH {STORED_ENTRIES}, {spellings_cte("brewery_records")}
SELECT dimension, original, normalized, max(batch) AS last_batch
FROM stored LEFT JOIN spellings USING (dimension, original)
GROUP BY ALL HAVING last_batch IS NULL OR last_batch < (SELECT max(batch) FROM brewery_records)
"""

NORMALIZATION_COLLISIONS = f"""
WITH {spellings_cte("brewery_records")},
counted AS (SELECT dimension, original, count(*) AS uses FROM spellings GROUP BY ALL)
SELECT dimension, normalized, count(*) AS spellings, sum(uses)::BIGINT AS records,
       first(original ORDER BY uses DESC, original) AS top_spelling, max(uses) AS top_records
FROM (SELECT *, {folded("original")} AS normalized FROM counted)
GROUP BY ALL HAVING count(*) > 1 OR normalized = ''
"""

MAPPING_HISTORY = f"""
WITH {LATEST_UPDATES},
entries AS (FROM usable QUALIFY update_id = min(update_id) OVER (PARTITION BY dimension, original, submitted_at)),
versions AS (
    FROM entries
    QUALIFY normalized IS DISTINCT FROM lag(normalized) OVER (PARTITION BY dimension, original ORDER BY submitted_at)
)
SELECT dimension, original, submitted_at AS valid_from,
       lead(submitted_at) OVER (PARTITION BY dimension, original ORDER BY submitted_at) AS valid_to,
       normalized, update_id
FROM versions
"""

MAPPING_UPDATE_IMPACT = f"""
WITH {STORED_ENTRIES}, {LATEST_UPDATES}, {spellings_cte("brewery_records")}
SELECT dimension, original, stored.normalized AS old_value, winners.normalized AS new_value,
       count(batch) AS records, count(DISTINCT batch) AS batches
FROM winners LEFT JOIN stored USING (dimension, original) LEFT JOIN spellings USING (dimension, original)
WHERE stored.normalized IS DISTINCT FROM winners.normalized
GROUP BY ALL
"""

RESOLVE_MAPPING_CHAINS = f"""
WITH RECURSIVE {LATEST_UPDATES},
steps AS (SELECT dimension, original AS reached, normalized AS onward FROM winners WHERE original <> normalized),
walks AS (
    SELECT dimension, original, original AS reached, [original] AS visited FROM winners
    UNION ALL
    SELECT dimension, original, onward, list_append(visited, onward)
    FROM walks JOIN steps USING (dimension, reached) WHERE NOT list_contains(visited, onward)
),
ends AS (FROM walks ANTI JOIN steps USING (dimension, reached))
SELECT dimension, original, reached AS resolved, len(visited)::INT - 1 AS hops, reached IS NULL AS cyclic
FROM winners LEFT JOIN ends USING (dimension, original)
"""
