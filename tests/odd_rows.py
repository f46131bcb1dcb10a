"""Edge-case rows to append to the sample tables. All rows, including the malformed JSON, are synthetic test data."""

import json
import math
from datetime import date, timedelta

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    make_response_row,
    entry,
    make_fact_row,
)

LATE_DATE = date(2026, 5, 31)
LONG_NAME = "Long " + " ".join(f"hop{i}" for i in range(800))

_EDGE_CASE_ENTRIES = [
    entry("Twin", id="twin-1", phone="007"),
    entry("Twin", id="twin-2", phone="008", city=" CAMPINAS "),
    entry("Twin ", id=""),
    entry("", id="", country="", state="", city="", brewery_type=""),
    entry(None, id="nameless"),
    entry("Placeless", city=None),
    entry("Пиво", country="Россия", state="07", city="Москва"),
    entry(
        "Slashes", country="a/b=c%d", state="__HIVE_DEFAULT_PARTITION__", city="x" * 400
    ),
    entry(LONG_NAME, state="s" * 400, latitude=" 1e1 ", longitude="1d"),
    entry("Infinite", latitude="-Infinity", longitude="NaN"),
    {},
]
_EDGE_CASE_PAGE = json.dumps(_EDGE_CASE_ENTRIES)


def _make_raw_file(run_date, file_name, content):
    return {
        "run_date": run_date,
        "file_name": file_name,
        "landed_at": NOON,
        "content": content,
    }


def _make_run(run_id, meta_body, per_page=2):
    return {
        "run_id": run_id,
        "run_date": DAY_1,
        "per_page": per_page,
        "meta_body": meta_body,
    }


def _make_update(update_id, offset_hours, original, normalized, dimension="city"):
    metadata = {
        "update_id": 900_000 + update_id,
        "submitted_at": NOON + timedelta(hours=offset_hours),
    }
    return metadata | {
        "dimension": dimension,
        "original": original,
        "normalized": normalized,
    }


EDGE_CASE_ROWS = {
    "raw_pages": [
        *(
            _make_raw_file(LATE_DATE, f"breweries_page_{page}.json", _EDGE_CASE_PAGE)
            for page in (*range(995, 1003), 101, 102, 10000)
        ),
        _make_raw_file(
            LATE_DATE,
            "a page+%20.json",
            '[{"Name": "cased", "a.b": [1, {"c": true}], "other_fields": 7}]',
        ),
        _make_raw_file(LATE_DATE, "UPPER.JSON", "not read"),
        _make_raw_file(date(2026, 5, 3), "only.json.tmp", "[{"),
        _make_raw_file(date(2026, 5, 10), "nameless.json", json.dumps([entry(None)])),
        _make_raw_file(date(2026, 5, 17), "empty.json", ""),
        _make_raw_file(date(2026, 5, 17), "fine.json", _EDGE_CASE_PAGE),
        _make_raw_file(DAY_1, "trailing.json", "[] []"),
        _make_raw_file(DAY_1, "nulls.json", "[{}, null]"),
        _make_raw_file(DAY_1, "scalar.json", "null"),
    ],
    "extract_runs": [
        _make_run(9001, '{"total": 3}'),
        _make_run(9002, '{"total": 0}'),
        _make_run(9003, '{"total": 2}', per_page=0),
        _make_run(9004, '{"total": "2"}'),
        _make_run(9005, '{"total": 2.0}'),
        _make_run(9006, '[{"total": 2}]'),
        _make_run(9007, '{"total": 9223372036854775807}', per_page=1),
        _make_run(9008, '{"total": 4}'),
        _make_run(9009, '{"total": 1}'),
        _make_run(9010, '{"total": 2} trailing'),
        _make_run(9011, '{"total": 0}', per_page=None),
    ],
    "api_responses": [
        make_response_row(9001, 1, 1),
        make_response_row(9001, 1, 2, None, None, error="timeout", elapsed_ms=None),
        make_response_row(9001, 2, 2),
        *[make_response_row(9001, 3, 1, _EDGE_CASE_PAGE)] * 3,
        make_response_row(9001, 3, 2, _EDGE_CASE_PAGE),
        make_response_row(9001, 3, 3, "surplus"),
        make_response_row(9001, 4, 1, "[{}]"),
        *(
            make_response_row(run_id, 1, 1, _EDGE_CASE_PAGE)
            for run_id in (9002, 9003, 9004, 9005, 9006, 9007, 9010, 9999)
        ),
        make_response_row(9008, 1, 1, '[{"id": 1}, "{}", 5, null, {"id": "1"}]'),
        make_response_row(9008, 1, 2, "null"),
        make_response_row(9009, 0, 1),
        make_response_row(9009, 4, 0),
        make_response_row(9009, 5, 1),
    ],
    "brewery_records": [
        {"record_id": start_id + i, "batch": batch, "page": i % 3, "loaded_at": NOON}
        | row
        for start_id, batch in ((-100, DAY_1), (2**62, DAY_3))
        for i, row in enumerate(_EDGE_CASE_ENTRIES * 2)
    ],
    "silver_fact": [
        make_fact_row(name, batch, **fields)
        for batch in (DAY_2, LATE_DATE)
        for name, fields in [
            *[("Copy", {"id": "copy", "latitude": math.nan, "longitude": 1.0})] * 3,
            ("Tie", {"part": "20", "phone": ""}),
            ("Tie", {"part": "100", "street": "Hop Lane"}),
            (
                None,
                {"country": None, "state": None, "city": None, "brewery_type": None},
            ),
            (
                "",
                {"id": "", "country": "", "state": "", "city": "", "brewery_type": ""},
            ),
            ("Digits", {"country": "", "state": "07"}),
            ("Digits", {"country": None, "state": "7"}),
            (
                LONG_NAME,
                {
                    "state": "s" * 400,
                    "id": "east",
                    "latitude": 10.0,
                    "longitude": 179.9999,
                },
            ),
            (
                LONG_NAME + "!",
                {
                    "state": "s" * 400,
                    "id": "west",
                    "latitude": 10.0,
                    "longitude": -179.9999,
                },
            ),
            ("Off the globe", {"id": "off", "latitude": math.inf, "longitude": 0.0}),
        ]
    ],
    "mapping_updates": [
        *[_make_update(1, 0, "a", "b")] * 2,
        _make_update(2, 0, "a", "ignored"),
        _make_update(3, 0, "b", "c"),
        _make_update(4, 0, "c", "b"),
        _make_update(5, 0, "", ""),
        _make_update(6, 1, "", "blank"),
        _make_update(7, 1.5, "", "blank"),
        _make_update(8, 30, "", ""),
        _make_update(9, 0, "a", "", "state"),
        _make_update(10, 9, "a", None),
        _make_update(11, 9, "a", "cased", "City"),
    ],
    "run_contexts": [
        {"context_id": 900_000 + i, "started_at": NOON} | fields
        for i, fields in enumerate(
            [
                {},
                {"tz": "Pacific/Auckland"},
                {"ds": "../a-b-/..", "tz": "Nowhere/Else"},
                {"ts": "2026-02-30T10:00:00", "ds": "2026-01-11"},
                {"ts": "2026-01-11 23:30:00.5-03:00"},
                {"ts": "2026-01-11T23:30:00-03:00", "tz": "UTC"},
                {"logical_date": NOON, "tz": "+02:00"},
            ]
        )
    ],
    "reviewed_pairs": [
        {
            "pair_id": 900_000,
            "left_record_id": -100,
            "right_record_id": -12345,
            "same_brewery": True,
        },
        {"pair_id": 900_001, "left_record_id": -90, "right_record_id": -90},
    ],
    "dim_country": [
        {"country": "Brasil", "country_norm": "B/R"},
        {"country": "Россия", "country_norm": ""},
    ],
    "dim_state": [{"state": "São Paulo", "state_norm": "007"}],
    "dim_city": [{"city": "Campinas", "city_norm": "CPS"}],
    "dim_brewery_type": [],
}
