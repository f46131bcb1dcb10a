"""DuckDB reference SQL for the silver layer queries."""

from maltlake.model import DETAIL_FIELDS, RECORD_FIELDS
from maltlake.plans.shared_sql import (
    CLEAN_RAW_RECORDS,
    COMPLETENESS,
    FIELDS,
    NORMALIZED_GROUP,
    GROUP,
    IS_IDENTIFIABLE,
    JOIN_MAPPINGS,
    MAPPED_GROUP,
    RAW_RECORDS,
    TYPED_COORDINATES,
)

_FACT_WITHOUT_NAN = f"""
fact AS (
    SELECT * REPLACE (
        if(isnan(longitude), NULL, longitude) AS longitude, if(isnan(latitude), NULL, latitude) AS latitude
    )
    FROM (SELECT batch, part, {FIELDS} FROM silver_fact)
)"""

CONFORM_RECORDS = f"SELECT * REPLACE ({TYPED_COORDINATES}) FROM (SELECT record_id, {FIELDS} FROM brewery_records)"

BUILD_SILVER_FACT = f"""
WITH {RAW_RECORDS}
SELECT batch, part, {FIELDS}
FROM (SELECT day_records.* REPLACE ({MAPPED_GROUP}) FROM day_records {JOIN_MAPPINGS})
WHERE {IS_IDENTIFIABLE}
"""

DEDUPLICATE_SILVER_BATCHES = f"""
SELECT batch, part, {FIELDS},
       {COMPLETENESS} - (isnan(longitude) IS TRUE)::INT - (isnan(latitude) IS TRUE)::INT AS completeness
FROM silver_fact
QUALIFY row_number() OVER (
    PARTITION BY batch, name, {GROUP}
    ORDER BY completeness DESC, part, {", ".join(f"{field} NULLS FIRST" for field in DETAIL_FIELDS)}
) = 1
"""

DEDUP_IDENTITY_ONLY = f"SELECT DISTINCT batch, name, {GROUP} FROM silver_fact"

RAW_TO_SILVER = f"WITH {CLEAN_RAW_RECORDS} SELECT batch, {FIELDS} FROM clean"

SILVER_WITH_EXTRA_COLUMNS = f"""
WITH {RAW_RECORDS},
extras AS (
    SELECT run_date AS batch, file_name, position, field, member ->> '$' AS value
    FROM (SELECT *, unnest(json_keys(entry)) AS field, unnest(json_extract(entry, '$.*')) AS member FROM raw_objects)
    WHERE field NOT IN {RECORD_FIELDS} AND json_type(member) <> 'NULL'
),
kept AS (
    SELECT batch, file_name, position, {FIELDS}, ({COMPLETENESS} + coalesce(filled, 0))::INT AS completeness
    FROM (SELECT * REPLACE ({NORMALIZED_GROUP}) FROM day_records WHERE {IS_IDENTIFIABLE})
    NATURAL LEFT JOIN (SELECT batch, file_name, position, count(*) AS filled FROM extras GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY batch, name, {GROUP} ORDER BY completeness DESC, file_name, position) = 1
)
FROM kept LEFT JOIN extras USING (batch, file_name, position)
"""

REPROCESS_BATCHES = f"""
WITH {CLEAN_RAW_RECORDS}
SELECT batch, country, state, count(*) AS row_count, true AS rebuilt FROM clean GROUP BY ALL
UNION ALL
SELECT batch, country, state, count(*), false FROM silver_fact ANTI JOIN clean USING (batch) GROUP BY ALL
"""

RESUME_BACKFILL = f"""
WITH {CLEAN_RAW_RECORDS},
outcomes AS (
    SELECT batch, 1 AS precedence, 'kept' AS status, count(*) AS row_count FROM silver_fact GROUP BY batch
    UNION ALL SELECT DISTINCT run_date, 2, 'failed', 0 FROM files WHERE entries IS NULL
    UNION ALL SELECT batch, 3, 'built', count(*) FROM clean GROUP BY batch
    UNION ALL SELECT DISTINCT batch, 4, 'failed', 0 FROM day_records
    UNION ALL SELECT DISTINCT run_date, 5, 'empty', 0 FROM raw_pages
)
SELECT batch, arg_min(status, precedence) AS status, arg_min(row_count, precedence) AS row_count
FROM outcomes GROUP BY batch
"""

READ_FACT_PARTITION = (
    f"WITH {_FACT_WITHOUT_NAN} FROM fact WHERE batch = (SELECT max(batch) FROM fact)"
)

COUNTRY_WRITE_SUMMARY = """
SELECT batch, country, count(*) AS row_count, count(DISTINCT state) AS states
FROM silver_fact WHERE country IS NOT NULL GROUP BY ALL
"""
