"""Shared DuckDB SQL fragments. Constants containing ``AS (`` are CTE definitions for use in a ``WITH`` clause."""

from maltlake.model import (
    COORDINATE_FIELDS,
    DETAIL_FIELDS,
    DIMENSIONS,
    IDENTITY_FIELDS,
    RECORD_FIELDS,
)

FIELDS = ", ".join(RECORD_FIELDS)
CONTENT_FIELDS = ", ".join(field for field in RECORD_FIELDS if field != "id")
GROUP = ", ".join(DIMENSIONS)
IS_IDENTIFIABLE = " AND ".join(f"{column} IS NOT NULL" for column in IDENTITY_FIELDS)
COMPLETENESS = " + ".join(f"({field} IS NOT NULL)::INT" for field in DETAIL_FIELDS)

_PRINTABLE_ASCII = "array_to_string([chr(code::INT) FOR code IN range(33, 127)], '')"
_FULL_WIDTH = "array_to_string([chr(code::INT + 65248) FOR code IN range(33, 127)], '')"


def folded(expr: str) -> str:
    """Return SQL that normalizes text. DuckDB lacks NFKD, so only accents, full-width forms, ﬁ and ½ are folded."""
    translated_expr = f"replace(replace(translate(lower({expr}), {_FULL_WIDTH}, {_PRINTABLE_ASCII}), 'ﬁ', 'fi'), '½', '1/2')"
    return f"trim(regexp_replace(strip_accents({translated_expr}), '[^a-z0-9]+', '_', 'g'), '_')"


def number(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null if it is not numeric."""
    numeric_pattern = r"(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{numeric_pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def try_parse_json(expr: str) -> str:
    """Return SQL that parses a string as JSON, yielding null if it is invalid."""
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def objects(json_expr: str) -> str:
    """Return SQL that extracts the elements of a JSON array of objects, yielding null for any other value."""
    non_object_types = (
        f"[kind FOR kind IN json_type({json_expr}, '$[*]') IF kind <> 'OBJECT']"
    )
    return f"CASE WHEN json_type({json_expr}) = 'ARRAY' AND len({non_object_types}) = 0 THEN json_extract({json_expr}, '$[*]') END"


def _typed_field(field: str) -> str:
    expr = f"(entry ->> '{field}')"
    return f"{number(expr) if field in COORDINATE_FIELDS else expr} AS {field}"


TYPED_FIELDS = ", ".join(map(_typed_field, RECORD_FIELDS))
NORMALIZED_GROUP = ", ".join(f"{folded(column)} AS {column}" for column in DIMENSIONS)
TYPED_COORDINATES = ", ".join(
    f"{number(column)} AS {column}" for column in COORDINATE_FIELDS
)
MAPPED_GROUP = ", ".join(f"{column}_norm AS {column}" for column in DIMENSIONS)
JOIN_MAPPINGS = " ".join(
    f"LEFT JOIN dim_{column} USING ({column})" for column in DIMENSIONS
)
IS_SUCCESSFUL_RESPONSE = "coalesce(status < 400 AND json_valid(body), false)"


def spellings_cte(table: str) -> str:
    """Return the ``spellings`` CTE, which unpivots ``table`` to one row per record and non-null dimension."""
    selects = (
        f"SELECT batch, '{column}' AS dimension, {column} AS original FROM {table}"
        for column in DIMENSIONS
    )
    return f"spellings AS (FROM ({' UNION ALL '.join(selects)}) WHERE original IS NOT NULL)"


STORED_ENTRIES = "stored(dimension, original, normalized) AS ({})".format(
    " UNION ALL ".join(
        f"SELECT '{column}', {column}, {column}_norm FROM dim_{column}"
        for column in DIMENSIONS
    )
)

UPSERTED_ENTRIES = f"""
SELECT dimension, original, CASE WHEN seen THEN {folded("original")} ELSE normalized END AS normalized
FROM stored FULL JOIN (SELECT DISTINCT dimension, original, true AS seen FROM spellings) USING (dimension, original)"""

LATEST_UPDATES = f"""
usable AS (
    SELECT DISTINCT * FROM mapping_updates
    WHERE dimension IN {DIMENSIONS} AND original IS NOT NULL AND normalized IS NOT NULL
),
winners AS (
    SELECT dimension, original, normalized, submitted_at, update_id FROM usable
    QUALIFY row_number() OVER (PARTITION BY dimension, original ORDER BY submitted_at DESC, update_id) = 1
)"""

RAW_RECORDS = f"""
documents AS (
    SELECT run_date, file_name, {try_parse_json("content")} AS document,
           row_number() OVER (PARTITION BY run_date ORDER BY file_name) - 1 AS file_no
    FROM raw_pages WHERE ends_with(file_name, '.json')
),
files AS (SELECT *, (file_no // 10 * 10)::VARCHAR AS part, {objects("document")} AS entries FROM documents),
raw_objects AS (
    SELECT run_date, file_name, part, generate_subscripts(entries, 1)::INT - 1 AS position, unnest(entries) AS entry
    FROM files
),
file_records AS (SELECT run_date AS batch, file_name, part, position, {TYPED_FIELDS} FROM raw_objects),
day_records AS (FROM file_records WHERE batch NOT IN (SELECT run_date FROM files WHERE entries IS NULL))"""

CLEAN_RAW_RECORDS = f"""{RAW_RECORDS},
clean AS (
    FROM (SELECT * REPLACE ({NORMALIZED_GROUP}) FROM day_records WHERE {IS_IDENTIFIABLE})
    QUALIFY row_number() OVER (PARTITION BY batch, name, {GROUP} ORDER BY {COMPLETENESS} DESC, file_name, position) = 1
)"""

PLANNED_RUNS = f"""
announced AS (
    SELECT run_id, run_date, per_page, meta,
           CASE WHEN json_type(meta, '$.total') = 'UBIGINT' THEN TRY_CAST(meta ->> '$.total' AS BIGINT) END AS total
    FROM (SELECT *, {try_parse_json("meta_body")} AS meta FROM extract_runs)
),
plans AS (
    SELECT *, CASE WHEN per_page > 0 THEN ((total::HUGEINT + per_page - 1) // per_page)::BIGINT END AS total_pages
    FROM announced
),
good AS (
    SELECT DISTINCT run_id, run_date, total_pages, attempt, page, requested_at, body
    FROM api_responses JOIN plans USING (run_id)
    WHERE attempt BETWEEN 1 AND 4 AND page BETWEEN 1 AND total_pages AND {IS_SUCCESSFUL_RESPONSE}
),
attempts AS (
    SELECT run_id, attempt, total_pages, count(*) AS good_pages, max(requested_at) AS last_page_at
    FROM good GROUP BY ALL
),
finished AS (SELECT run_id, min(attempt) AS attempt FROM attempts WHERE good_pages = total_pages GROUP BY ALL),
fetched AS (
    SELECT run_id, run_date, page, {try_parse_json("body")} AS document FROM good JOIN finished USING (run_id, attempt)
)"""

IDENTIFIABLE_RECORDS = f"""
identifiable AS (
    SELECT *, {COMPLETENESS} AS completeness
    FROM (SELECT * REPLACE ({NORMALIZED_GROUP}, {TYPED_COORDINATES}) FROM brewery_records WHERE {IS_IDENTIFIABLE})
)"""

STORED_BREWERIES = (
    f"breweries AS (SELECT DISTINCT batch, name, {GROUP} FROM silver_fact)"
)


def calendar_cte(table: str) -> str:
    """Return the ``calendar`` CTE: each batch in ``table`` with its sequence number and previous and next batch."""
    return f"""
calendar AS (
    SELECT batch, row_number() OVER by_date AS batch_no,
           lag(batch) OVER by_date AS previous_batch, lead(batch) OVER by_date AS next_batch
    FROM (SELECT DISTINCT batch FROM {table}) WINDOW by_date AS (ORDER BY batch)
)"""


def distance_m(left_table: str, right_table: str) -> str:
    """Return SQL for the haversine distance in metres between two tables' ``latitude``/``longitude`` points."""
    haversine = (
        f"sin(radians({right_table}.latitude - {left_table}.latitude) / 2) ** 2"
        f" + cos(radians({left_table}.latitude)) * cos(radians({right_table}.latitude))"
        f" * sin(radians({right_table}.longitude - {left_table}.longitude) / 2) ** 2"
    )
    return f"2 * 6371000 * atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine}))))"
