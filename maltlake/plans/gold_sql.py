"""DuckDB reference queries for the gold plans."""

from maltlake.model import DIMENSIONS
from maltlake.plans.shared_sql import (
    CLEAN_RAW_RECORDS,
    GROUP,
    IDENTIFIABLE_RECORDS,
    STORED_BREWERIES,
    calendar_cte,
)

_ISO_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"

_RUN_DAYS = rf"""
candidates AS (
    SELECT *, coalesce(logical_date, data_interval_start, execution_date) AS stamp,
           CASE WHEN stamp IS NULL THEN coalesce(ts, ds) END AS text,
           coalesce(length(text) = 10 AND length(replace(text, '-', '')) = 8, false) AS is_verbatim,
           CASE WHEN regexp_full_match(text, '{_ISO_TIME}')
                THEN TRY_CAST(text || if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
           END AS written,
           coalesce(stamp, written, started_at) AS instant
    FROM run_contexts
),
run_days AS (
    SELECT context_id,
           CASE WHEN is_verbatim THEN text
                WHEN coalesce(tz, '') <> '' THEN strftime(timezone(zones.name, instant), '%Y-%m-%d')
                WHEN written IS NOT NULL THEN left(text, 10)
                ELSE strftime(timezone('UTC', instant), '%Y-%m-%d') END AS run_day,
           CASE WHEN logical_date IS NOT NULL THEN 'logical_date'
                WHEN data_interval_start IS NOT NULL THEN 'data_interval_start'
                WHEN execution_date IS NOT NULL THEN 'execution_date'
                WHEN is_verbatim OR written IS NOT NULL THEN if(ts IS NULL, 'ds', 'ts')
                ELSE 'started_at' END AS source
    FROM candidates LEFT JOIN pg_timezone_names() AS zones ON zones.name = tz
)"""

_BREWERY_COUNTS = f"""{STORED_BREWERIES}, {calendar_cte("silver_fact")},
counts AS (FROM (SELECT batch, {GROUP}, count(*) AS count FROM breweries GROUP BY ALL) JOIN calendar USING (batch))"""

RAW_TO_GOLD = f"WITH {CLEAN_RAW_RECORDS} SELECT batch, {GROUP}, count(*) AS count FROM clean GROUP BY ALL"

BUILD_GOLD_COUNTS = (
    f"SELECT batch, {GROUP}, count(*) AS count FROM silver_fact GROUP BY ALL"
)

RELEASE_CHECKED_BATCHES = f"""
WITH RECURSIVE sizes AS (
    SELECT batch, row_number() OVER (ORDER BY batch) AS batch_no, count(*) AS rows_in,
           count(DISTINCT (name, {GROUP})) AS breweries, count(DISTINCT ({GROUP})) AS localities
    FROM silver_fact GROUP BY batch
),
gate(batch_no, served_batch, served_groups, served_count) AS (
    SELECT batch_no, batch, localities, breweries FROM sizes WHERE batch_no = 1
    UNION ALL
    SELECT batch_no, if(is_held, served_batch, batch), if(is_held, served_groups, localities),
           if(is_held, served_count, breweries)
    FROM (
        SELECT sizes.*, gate.* EXCLUDE (batch_no), 5 * breweries < 4 * served_count AS is_held
        FROM gate JOIN sizes ON sizes.batch_no = gate.batch_no + 1
    )
)
SELECT batch, rows_in, breweries, if(served_batch = batch, 'released', 'held') AS status,
       served_batch, served_groups, served_count
FROM sizes JOIN gate USING (batch_no)
"""

RESTATE_LATE_BATCHES = f"""
WITH {IDENTIFIABLE_RECORDS}, {calendar_cte("brewery_records")},
arrivals AS (SELECT batch, name, {GROUP}, timezone('UTC', min(loaded_at))::DATE AS day FROM identifiable GROUP BY ALL),
steps AS (
    SELECT batch, {GROUP}, run_no, count(*) AS added
    FROM (SELECT *, (SELECT count(*) + 1 FROM calendar WHERE calendar.batch < day)::INT AS run_no FROM arrivals)
    GROUP BY ALL
)
SELECT batch, {GROUP}, run_no, (sum(added) OVER so_far)::BIGINT AS count,
       (sum(added) OVER so_far)::BIGINT - added AS previous_count,
       run_no > min(run_no) OVER (PARTITION BY batch) AS restated
FROM steps WINDOW so_far AS (PARTITION BY batch, {GROUP} ORDER BY run_no)
"""

LOAD_WAREHOUSE_STAR = f"""
WITH {STORED_BREWERIES}
SELECT batch, name, {GROUP},
       dense_rank() OVER (ORDER BY location_since, country NULLS FIRST, state NULLS FIRST, city NULLS FIRST)
           AS location_key,
       dense_rank() OVER (ORDER BY type_since, brewery_type NULLS FIRST) AS type_key, location_since
FROM (
    SELECT *, min(batch) OVER (PARTITION BY country, state, city) AS location_since,
           min(batch) OVER (PARTITION BY brewery_type) AS type_since
    FROM breweries
)
"""

RESOLVE_RUN_DAY = f"WITH {_RUN_DAYS} FROM run_days"

SCHEDULED_GOLD_RUNS = f"""
WITH {_RUN_DAYS}
SELECT run_day, runs, count(batch) AS group_count, coalesce(sum(count), 0)::BIGINT AS row_count
FROM (SELECT run_day, count(*) AS runs FROM run_days WHERE run_day IS NOT NULL GROUP BY ALL)
LEFT JOIN ({BUILD_GOLD_COUNTS}) ON batch::VARCHAR = run_day
GROUP BY ALL
"""

GOLD_CITY_COUNTS = f"""
WITH {STORED_BREWERIES} SELECT batch, country, state, city, count(*) AS breweries_count FROM breweries GROUP BY ALL
"""

MERGE_GOLD_BATCHES = f"""
SELECT {GROUP}, count(*) AS batches, min(batch) AS first_batch, max(batch) AS last_batch,
       sum(count)::BIGINT AS total_count, min(count) AS min_count, max(count) AS max_count
FROM ({BUILD_GOLD_COUNTS}) GROUP BY ALL
"""

PUBLISH_GOLD_TABLE = f"""
WITH {_BREWERY_COUNTS},
marked AS (
    SELECT *, lag([batch_no + 1, count]) OVER (PARTITION BY {GROUP} ORDER BY batch)
              IS DISTINCT FROM [batch_no, count] AS changed
    FROM counts
)
SELECT {GROUP}, arg_max(count, batch) AS count, max(batch) FILTER (changed) AS changed_batch
FROM marked GROUP BY ALL HAVING bool_or(next_batch IS NULL)
"""

GOLD_ROLLUP = f"""
WITH {STORED_BREWERIES}
SELECT batch, 'city' AS level, country, state, city, count(*) AS breweries FROM breweries GROUP BY ALL
UNION ALL SELECT batch, 'state', country, state, NULL, count(*) FROM breweries GROUP BY batch, country, state
UNION ALL SELECT batch, 'country', country, NULL, NULL, count(*) FROM breweries GROUP BY batch, country
UNION ALL SELECT batch, 'all', NULL, NULL, NULL, count(*) FROM breweries GROUP BY batch
"""

TOP_CITIES_PER_COUNTRY = f"""
SELECT batch, country,
       (row_number() OVER (PARTITION BY batch, country ORDER BY breweries_count DESC, state, city))::INT AS rank,
       state, city, breweries_count AS breweries
FROM ({GOLD_CITY_COUNTS}) WHERE country || state || city IS NOT NULL
QUALIFY rank <= 10
"""

TYPE_MIX_BY_STATE = f"""
WITH {STORED_BREWERIES}
SELECT batch, country, state, brewery_type, count(*) AS breweries,
       count(*) / sum(count(*)) OVER (PARTITION BY batch, country, state) AS share
FROM breweries GROUP BY batch, country, state, brewery_type
"""

GOLD_COUNT_CHANGES = f"""
WITH {_BREWERY_COUNTS},
compared AS (
    SELECT coalesce(later.batch, earlier.next_batch) AS batch,
           {", ".join(f"coalesce(later.{key}, earlier.{key}) AS {key}" for key in DIMENSIONS)},
           coalesce(later.previous_batch, earlier.batch) AS previous_batch,
           coalesce(earlier.count, 0) AS previous_count, coalesce(later.count, 0) AS count
    FROM counts AS later FULL JOIN counts AS earlier
      ON later.batch = earlier.next_batch
     AND {" AND ".join(f"later.{key} IS NOT DISTINCT FROM earlier.{key}" for key in DIMENSIONS)}
)
SELECT *, count - previous_count AS delta FROM compared WHERE batch > previous_batch AND count <> previous_count
"""
