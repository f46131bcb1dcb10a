"""DuckDB reference queries for the history plans."""

from maltlake.model import RECORD_FIELDS
from maltlake.plans.shared_sql import CONTENT_FIELDS, FIELDS, calendar_cte, folded

_VERSIONS = f"""{calendar_cte("brewery_records")},
versions AS (
    FROM brewery_records JOIN calendar USING (batch) WHERE id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY batch, id)
)"""

_CHANGED_FIELDS = ", ".join(
    f"if(later.{field} IS DISTINCT FROM earlier.{field}, '{field}', NULL)"
    for field in RECORD_FIELDS
)

COMPARE_BATCHES = f"""
WITH {_VERSIONS}
FROM (
    SELECT coalesce(later.batch, earlier.next_batch) AS batch, coalesce(later.id, earlier.id) AS id,
           CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN earlier.id = later.id THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
    FROM (FROM versions WHERE previous_batch IS NOT NULL) AS later
    FULL JOIN (FROM versions WHERE next_batch IS NOT NULL) AS earlier
      ON later.id = earlier.id AND later.batch = earlier.next_batch
)
WHERE changed_fields IS DISTINCT FROM ''
"""

MERGE_CURRENT_DIRECTORY = f"""
WITH {_VERSIONS}
SELECT {FIELDS}, min(batch) OVER (PARTITION BY id) AS first_batch, batch AS last_batch, next_batch IS NULL AS active
FROM versions QUALIFY batch = max(batch) OVER (PARTITION BY id)
"""

BREWERY_HISTORY = f"""
WITH {_VERSIONS},
periods AS (
    SELECT {FIELDS}, stretch, min(batch) AS valid_from, last(next_batch ORDER BY batch) AS valid_to
    FROM (SELECT *, batch_no - row_number() OVER (PARTITION BY id, {CONTENT_FIELDS} ORDER BY batch) AS stretch FROM versions)
    GROUP BY ALL
)
SELECT {FIELDS}, (row_number() OVER (PARTITION BY id ORDER BY valid_from))::INT AS period_no, valid_from, valid_to
FROM periods
"""

TYPE_TRANSITIONS = f"""
WITH {_VERSIONS},
typed AS (SELECT id, batch, {folded("brewery_type")} AS to_type FROM versions WHERE brewery_type IS NOT NULL)
SELECT batch, from_type, to_type, count(*) AS breweries
FROM (SELECT *, lag(to_type) OVER (PARTITION BY id ORDER BY batch) AS from_type FROM typed)
WHERE from_type <> to_type GROUP BY ALL
"""
