"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from maltlake.plans.shared_sql import (
    NORMALIZED_GROUP,
    GROUP,
    IDENTIFIABLE_RECORDS,
    IS_SUCCESSFUL_RESPONSE,
    IS_IDENTIFIABLE,
    JOIN_MAPPINGS,
    UPSERTED_ENTRIES,
    MAPPED_GROUP,
    PLANNED_RUNS,
    RAW_RECORDS,
    STORED_ENTRIES,
    LATEST_UPDATES,
    spellings_cte,
)

STREAM_RAW_TO_SILVER = f"""
WITH {RAW_RECORDS} SELECT * EXCLUDE (part) REPLACE ({NORMALIZED_GROUP}) FROM file_records WHERE {IS_IDENTIFIABLE}
"""

STREAM_DIMENSION_UPDATES = (
    f"WITH {STORED_ENTRIES}, {spellings_cte('brewery_records')} {UPSERTED_ENTRIES}"
)

STREAM_MAPPING_UPSERTS = f"WITH {LATEST_UPDATES} FROM winners"

STREAM_DEDUP_MOST_COMPLETE = f"""
WITH {IDENTIFIABLE_RECORDS}
SELECT batch, name, {GROUP}, first(record_id ORDER BY completeness DESC, record_id) AS record_id,
       max(completeness) AS completeness, count(*) AS copies
FROM identifiable GROUP BY ALL
"""

STREAM_GOLD_COUNTS = f"""
WITH {IDENTIFIABLE_RECORDS} SELECT batch, {GROUP}, count(DISTINCT name) AS count FROM identifiable GROUP BY ALL
"""

STREAM_LOOKUP_AND_REJECT = f"""
SELECT *, {IS_IDENTIFIABLE} AS accepted
FROM (SELECT record_id, batch, name, {MAPPED_GROUP} FROM brewery_records {JOIN_MAPPINGS})
"""

STREAM_FETCH_ERROR_WINDOWS = f"""
SELECT to_timestamp(floor(epoch(requested_at) / 600) * 600) AS window_start, count(*) AS requests,
       count(*) FILTER (NOT {IS_SUCCESSFUL_RESPONSE}) AS failures, max(elapsed_ms) AS max_elapsed_ms,
       5 * failures >= requests AS alert
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY window_start
"""

STREAM_RUN_COMPLETION = f"""
WITH {PLANNED_RUNS}
SELECT run_id, total_pages, coalesce(max(good_pages), 0) AS good_pages,
       min(attempt) FILTER (good_pages = total_pages) AS attempt,
       arg_min(last_page_at, attempt) FILTER (good_pages = total_pages) AS completed_at
FROM plans LEFT JOIN attempts USING (run_id, total_pages) WHERE total_pages > 0 GROUP BY ALL
"""
