"""DuckDB reference SQL for the raw layer queries."""

from maltlake.model import RECORD_FIELDS
from maltlake.plans.shared_sql import FIELDS, RAW_RECORDS

_JSON_MEMBERS = f"""{RAW_RECORDS},
members AS (
    SELECT * EXCLUDE (entry), unnest(json_keys(entry)) AS field, unnest(json_extract(entry, '$.*')) AS value
    FROM raw_objects
)"""

SCAN_RAW_DAY = f"""
WITH {RAW_RECORDS}
SELECT batch AS run_date, file_name, position, {FIELDS}
FROM day_records WHERE batch = (SELECT max(run_date) FROM raw_pages)
"""

VALIDATE_RAW_FILES = f"""
WITH {RAW_RECORDS}
SELECT run_date, file_name,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
            WHEN entries IS NULL THEN 'not_objects'
            WHEN len(entries) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       len(entries)::INT AS records,
       bool_and(entries IS NOT NULL) OVER (PARTITION BY run_date) AS day_readable
FROM files
"""

CHECK_REQUIRED_COLUMNS = f"""
WITH {_JSON_MEMBERS},
file_groups AS (
    SELECT run_date, part, count(*)::INT AS files, (count(*) - count(entries))::INT AS unreadable,
           coalesce(sum(len(entries)), 0)::BIGINT AS records
    FROM files GROUP BY ALL
),
present AS (SELECT run_date, part, list(DISTINCT field) AS found FROM members GROUP BY ALL),
checked AS (
    SELECT *, [key FOR key IN ['country', 'state', 'city', 'name', 'brewery_type'] IF key NOT IN found] AS absent
    FROM file_groups LEFT JOIN present USING (run_date, part)
)
SELECT run_date, part, files, unreadable, records, coalesce(array_to_string(absent, ','), '') AS missing,
       CASE WHEN unreadable > 0 OR len(absent) > 0 THEN 'failed'
            WHEN records = 0 THEN 'skipped'
            ELSE 'ok' END AS verdict
FROM checked
"""

CARRY_EXTRA_COLUMNS = f"""
WITH {_JSON_MEMBERS}
SELECT run_date, file_name, position, field, members.value ->> '$' AS value
FROM members WHERE field NOT IN {RECORD_FIELDS} AND json_type(members.value) <> 'NULL'
"""

RAW_SCHEMA_DRIFT = f"""
WITH {_JSON_MEMBERS},
daily AS (
    SELECT run_date, field,
           lower(json_type(value)).regexp_replace('u?bigint|double', 'number').replace('varchar', 'string') AS kind,
           count(*) AS objects, count(DISTINCT file_name) AS files
    FROM members GROUP BY ALL
)
SELECT run_date, field, kind AS json_type, objects, files, field IN {RECORD_FIELDS} AS known,
       run_date = min(run_date) OVER (PARTITION BY field, kind) AS is_new
FROM daily
"""

RAW_LANDING_GAPS = r"""
SELECT run_date, count(*) FILTER (is_page) AS page_files, coalesce(max(page), 0) AS last_page,
       count(*) FILTER (is_page AND timezone('UTC', landed_at)::DATE > run_date) AS late_files,
       count(*) FILTER (NOT is_page) AS leftover_files,
       last_page - count(DISTINCT page) FILTER (page > 0) AS missing_pages
FROM (
    SELECT *, ends_with(file_name, '.json') AS is_page,
           TRY_CAST(regexp_extract(file_name, '_page_(\d+)\.json$', 1) AS BIGINT) AS page
    FROM raw_pages
)
GROUP BY run_date
"""
