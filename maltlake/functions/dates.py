"""Date and timestamp expressions for resolving job run dates."""

from __future__ import annotations

import zoneinfo
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltlake.functions.columns import as_column

SECONDS_PER_DAY = 86_400

# Scheduler context fields that can supply the run date, in order of precedence.
TIMESTAMP_CONTEXT_KEYS = ("logical_date", "data_interval_start", "execution_date")
STRING_CONTEXT_KEYS = ("ts", "ds")

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(as_column(timestamp)) / SECONDS_PER_DAY).cast("int")
    )


def to_local_date(timestamp: Column, tz: Column) -> Column:
    """Return the date of a timestamp in an IANA time zone, or null if the zone is unknown."""
    epoch_parts = [F.lit(part) for part in (1970, 1, 1, 0, 0, 0)]
    is_valid_tz = (
        F.find_in_set(tz, F.lit(_get_iana_zone_names())) > 0
    ) & F.try_make_timestamp(*epoch_parts, tz).isNotNull()
    return to_utc_date(F.from_utc_timestamp(timestamp, F.when(is_valid_tz, tz)))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""

    def to_seconds(hh_mm: Column) -> Column:
        return (
            hh_mm.substr(1, 2).try_cast("int") * 3600
            + hh_mm.substr(4, 2).try_cast("int") * 60
        )

    midnight_seconds = (
        F.unix_date(text.substr(1, 10).try_cast("date")).cast("long") * SECONDS_PER_DAY
    )
    seconds_of_day = to_seconds(text.substr(12, 5)) + text.substr(18, 2).try_cast("int")
    sign = text.substr(-6, 1)
    abs_offset = to_seconds(text.substr(-5, 5))
    offset = F.when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.timestamp_seconds(midnight_seconds + seconds_of_day - offset),
    )


def run_day(
    tz: Column | str,
    started_at_col: str = "started_at",
    timestamp_cols: Sequence[str] = TIMESTAMP_CONTEXT_KEYS,
    string_cols: Sequence[str] = STRING_CONTEXT_KEYS,
) -> Column:
    """Resolve the run date from a scheduler context, as a struct of ``run_day`` and its ``source`` column name.

    The first non-null candidate is used. A date-shaped string is taken verbatim, and any other string must be an
    ISO timestamp; the fallback is the job's start time. Timestamps are converted to dates in ``tz``. Without a time
    zone, strings keep their date part and timestamps use their UTC date.
    """
    tz = F.nullif(as_column(tz), F.lit(""))
    timestamp = F.coalesce(*timestamp_cols)
    text = F.coalesce(*string_cols)
    candidate_name = F.coalesce(
        *[
            F.when(F.col(name).isNotNull(), name)
            for name in (*timestamp_cols, *string_cols)
        ]
    )
    parsed = parse_iso_timestamp(text)
    is_verbatim = (
        timestamp.isNull()
        & (F.length(text) == 10)
        & (F.regexp_count(text, F.lit("-")) == 2)
    )
    day = (
        F.when(is_verbatim, text)
        .when(
            tz.isNotNull(),
            to_local_date(F.coalesce(timestamp, parsed, started_at_col), tz).cast(
                "string"
            ),
        )
        .when(timestamp.isNull() & parsed.isNotNull(), text.substr(1, 10))
        .otherwise(to_utc_date(F.coalesce(timestamp, started_at_col)).cast("string"))
    )
    source = F.when(
        timestamp.isNotNull() | is_verbatim | parsed.isNotNull(), candidate_name
    ).otherwise(started_at_col)
    return F.struct(day.alias("run_day"), source.alias("source"))


@cache
def _get_iana_zone_names() -> str:
    """Return a comma-separated allowlist of zone names. Spark itself also accepts offsets and abbreviations like ``PST``."""
    return ",".join(sorted(zoneinfo.available_timezones()))
