"""DuckDB reference SQL for the data quality queries."""

from maltlake.model import DIMENSIONS
from maltlake.plans.shared_sql import (
    COMPLETENESS,
    CONTENT_FIELDS,
    FIELDS,
    NORMALIZED_GROUP,
    GROUP,
    IDENTIFIABLE_RECORDS,
    JOIN_MAPPINGS,
    TYPED_COORDINATES,
    calendar_cte,
    distance_m,
)

_REJECTION_REASONS = ", ".join(
    f"CASE WHEN {column} IS NULL THEN '{column}:null' WHEN {column}_norm IS NULL THEN '{column}:unmapped' END"
    for column in DIMENSIONS
)

QUARANTINE_INCOMPLETE_RECORDS = f"""
SELECT record_id, batch, id, concat_ws(',', if(name IS NULL, 'name:null', NULL), {_REJECTION_REASONS}) AS reasons
FROM brewery_records {JOIN_MAPPINGS} WHERE reasons <> ''
"""

RUN_METRICS = f"""
WITH {IDENTIFIABLE_RECORDS},
arrived AS (SELECT batch, count(DISTINCT page) AS pages, count(*) AS records_in FROM brewery_records GROUP BY ALL),
passed AS (
    SELECT batch, count(*) AS accepted,
           count(DISTINCT (name, {GROUP})) AS breweries, count(DISTINCT ({GROUP})) AS places
    FROM identifiable GROUP BY ALL
)
SELECT batch, pages, records_in, records_in - coalesce(accepted, 0) AS rejected,
       coalesce(accepted - breweries, 0) AS removed, coalesce(breweries, 0) AS kept, coalesce(places, 0) AS gold_groups
FROM arrived LEFT JOIN passed USING (batch)
"""

COMPLETENESS_PROFILE = f"""
SELECT batch, completeness, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY batch) AS share
FROM (SELECT batch, {COMPLETENESS} AS completeness FROM (SELECT * REPLACE ({TYPED_COORDINATES}) FROM brewery_records))
GROUP BY batch, completeness
"""

FIELD_FILL_RATES = f"""
SELECT batch, field, count(*) AS records, count(*) - count(value) AS null_count,
       count(*) FILTER (replace(value, ' ', '') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length, (records - null_count - blank_count) / records AS fill_rate
FROM brewery_records UNPIVOT INCLUDE NULLS (value FOR field IN ({FIELDS}))
GROUP BY batch, field
"""

VOLUME_ALERTS = f"""
WITH {calendar_cte("silver_fact")}
SELECT calendar.batch, country,
       count(*) FILTER (silver_fact.batch = calendar.batch) AS row_count,
       count(*) FILTER (silver_fact.batch = previous_batch) AS previous_count,
       CASE WHEN previous_count = 0 THEN 'new'
            WHEN row_count = 0 THEN 'gone'
            WHEN 5 * row_count < 4 * previous_count THEN 'drop'
            WHEN 5 * row_count > 6 * previous_count THEN 'jump' END AS alert
FROM calendar JOIN silver_fact ON silver_fact.batch BETWEEN previous_batch AND calendar.batch
GROUP BY calendar.batch, country
"""

ARRIVAL_DELAY_PROFILE = """
SELECT DISTINCT batch, days_late, count(*) OVER (PARTITION BY batch, days_late) AS records,
       cume_dist() OVER (PARTITION BY batch ORDER BY days_late) AS share_arrived
FROM (SELECT batch, (timezone('UTC', loaded_at)::DATE - batch)::INT AS days_late FROM brewery_records)
"""

REPEATED_ID_AUDIT = f"""
SELECT batch, id, count(*) AS copies, count(DISTINCT page) AS pages, count(DISTINCT [{CONTENT_FIELDS}]) AS versions,
       min(record_id) AS first_record_id, versions > 1 AS conflict
FROM brewery_records WHERE id IS NOT NULL GROUP BY batch, id HAVING copies > 1
"""

COORDINATE_OUTLIERS = f"""
WITH points AS (
    SELECT DISTINCT batch, id, country, state, city, latitude, longitude,
           CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
                WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS fault
    FROM silver_fact WHERE NOT isnan(latitude) AND NOT isnan(longitude)
),
centres AS (
    SELECT batch, country, state, city, median(latitude) AS latitude, median(longitude) AS longitude
    FROM points WHERE fault IS NULL AND country <> '' AND state <> '' AND city <> ''
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT points.* EXCLUDE (fault), coalesce(fault, 'far') AS problem,
       CASE WHEN fault IS NULL THEN {distance_m("points", "centres")} / 1000 END AS distance_km
FROM points LEFT JOIN centres USING (batch, country, state, city)
WHERE fault IS NOT NULL OR distance_km > 50
"""

# Exact counts serve as the reference for the approximate query.
APPROX_FREQUENT_LOCALITIES = f"""
SELECT country, state, city, count(*) AS estimated_records
FROM (SELECT {NORMALIZED_GROUP} FROM brewery_records) WHERE country || state || city IS NOT NULL
GROUP BY country, state, city QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""
