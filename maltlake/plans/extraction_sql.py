"""DuckDB reference queries for the extraction plans."""

from maltlake.plans.shared_sql import (
    NORMALIZED_GROUP,
    GROUP,
    IS_IDENTIFIABLE,
    PLANNED_RUNS,
    TYPED_FIELDS,
    objects,
)

_FETCHED_RECORDS = f"""{PLANNED_RUNS},
pages AS (SELECT *, {objects("document")} AS entries FROM fetched),
records AS (
    SELECT run_id, run_date, page, position, {TYPED_FIELDS}
    FROM (
        SELECT run_id, run_date, page, generate_subscripts(entries, 1)::INT - 1 AS position, unnest(entries) AS entry
        FROM pages WHERE run_id NOT IN (SELECT run_id FROM pages WHERE entries IS NULL)
    )
)"""

EXTRACT_TO_RAW = f"""
WITH {PLANNED_RUNS},
saved AS (FROM good QUALIFY page = row_number() OVER (PARTITION BY run_id, attempt ORDER BY page))
SELECT run_id, page,
       strftime(run_date, 'year=%Y/month=%m/day=%d') || printf('/breweries_page_%03d.json', page) AS path,
       saved.attempt,
       CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)::INT END AS records,
       finished.attempt IS NOT NULL AS run_complete
FROM saved LEFT JOIN finished USING (run_id)
WHERE saved.attempt <= coalesce(finished.attempt, 4)
QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY saved.attempt DESC) = 1
"""

API_TO_GOLD = f"""
WITH {_FETCHED_RECORDS}
SELECT * EXCLUDE (name), count(DISTINCT name) AS count
FROM (SELECT run_date AS batch, name, {NORMALIZED_GROUP} FROM records WHERE {IS_IDENTIFIABLE})
GROUP BY ALL
"""

RUN_LABELLED_BATCHES = f"""
WITH {_FETCHED_RECORDS},
published AS (
    SELECT run_id, count(DISTINCT (name, {GROUP})) AS breweries, count(DISTINCT ({GROUP})) AS localities
    FROM (SELECT run_id, name, {NORMALIZED_GROUP} FROM records WHERE {IS_IDENTIFIABLE}) GROUP BY run_id
)
SELECT run_id::VARCHAR AS batch, run_date,
       CASE WHEN total_pages IS DISTINCT FROM 0 AND attempt IS NULL THEN 'extract_failed'
            WHEN breweries > 0 THEN 'published'
            WHEN run_id IN (SELECT run_id FROM pages WHERE len(entries) IS DISTINCT FROM 0) THEN 'silver_failed'
            ELSE 'empty' END AS outcome,
       coalesce(breweries, 0) AS silver_rows, coalesce(localities, 0) AS gold_groups
FROM plans LEFT JOIN finished USING (run_id) LEFT JOIN published USING (run_id)
"""

READ_PAGED_SOURCE = f"WITH {_FETCHED_RECORDS} SELECT * EXCLUDE (run_date) FROM records"

PLAN_PAGE_COUNTS = f"""
WITH {PLANNED_RUNS}
SELECT run_id, total, total_pages,
       CASE WHEN json_type(meta) IS DISTINCT FROM 'OBJECT' THEN 'no_meta'
            WHEN total IS NULL THEN 'bad_total'
            WHEN total_pages IS NULL THEN 'bad_per_page' END AS problem
FROM plans
"""

CLASSIFY_FETCH_OUTCOMES = """
SELECT DISTINCT run_id, attempt, page,
       CASE WHEN status IS NULL AND error IN ('timeout', 'connection') THEN 'network'
            WHEN status IS NULL THEN 'unexpected'
            WHEN status >= 400 THEN 'http_error'
            WHEN json_valid(body) THEN 'ok'
            ELSE 'not_json' END AS outcome,
       CASE WHEN outcome IN ('http_error', 'not_json') THEN left(coalesce(body, ''), 200) END AS preview
FROM api_responses
"""

LIST_FAILED_RUNS = f"""
WITH {_FETCHED_RECORDS},
last_attempts AS (
    SELECT run_id, run_date, coalesce(max(attempt) FILTER (attempt BETWEEN 1 AND 4 AND page >= 1), 1) AS attempt
    FROM plans ANTI JOIN finished USING (run_id) LEFT JOIN api_responses USING (run_id)
    WHERE total_pages > 0 GROUP BY run_id, run_date
),
saved AS (FROM good QUALIFY page = row_number() OVER (PARTITION BY run_id, attempt ORDER BY page)),
stops AS (
    SELECT run_id, last_attempts.run_date, attempt, count(saved.page) + 1 AS page
    FROM last_attempts LEFT JOIN saved USING (run_id, attempt) GROUP BY ALL
)
SELECT run_id, run_date, 'plan' AS stage, NULL::BIGINT AS page, problem AS reason
FROM ({PLAN_PAGE_COUNTS}) JOIN extract_runs USING (run_id) WHERE problem IS NOT NULL
UNION ALL
SELECT run_id, run_date, 'fetch', page, coalesce(outcome, 'no_answer')
FROM stops LEFT JOIN ({CLASSIFY_FETCH_OUTCOMES}) USING (run_id, attempt, page)
UNION ALL
SELECT run_id, run_date, 'decode', min(page), 'not_records' FROM pages WHERE entries IS NULL GROUP BY run_id, run_date
"""

RECONCILE_EXTRACTIONS = f"""
WITH {PLANNED_RUNS},
found AS (
    SELECT run_id, count(*) AS objects, count(DISTINCT entry ->> 'id') AS ids
    FROM (SELECT run_id, unnest(json_extract(document, '$[*]')) AS entry FROM fetched)
    WHERE json_type(entry) = 'OBJECT' GROUP BY ALL
),
bad AS (SELECT run_id, count(*) AS pages FROM fetched WHERE json_type(document) <> 'ARRAY' GROUP BY ALL)
SELECT run_id, total, coalesce(objects, 0) AS records, coalesce(ids, 0) AS distinct_ids,
       coalesce(bad.pages, 0) AS bad_pages, total - distinct_ids AS shortfall,
       total = records AND total = distinct_ids AND bad_pages = 0 AS balanced
FROM plans LEFT JOIN found USING (run_id) LEFT JOIN bad USING (run_id)
WHERE total_pages = 0 OR run_id IN (SELECT run_id FROM finished)
"""
