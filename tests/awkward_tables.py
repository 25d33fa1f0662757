"""Generators for small input tables dense with edge cases. All data is synthetic, including the corrupt documents."""

import json
import random
from datetime import date, datetime, timedelta

from isohyet.variables import MEASURE_NAMES, VARIABLE_NAMES
from tests.support import NAN, at, location

CATALOG = [
    location("east", 10.0, 179.9, timezone="Pacific/Auckland"),
    location("west", 10.2, -179.8, timezone="America/St_Johns", country=None),
    location("twin", 10.2, -179.8, timezone="+02:00", name='Twïn "B", \\ '),
    location("Twin", 10.9, 179.6, timezone="europe/vienna", elevation=None),
    location("pôle 1", 89.9, 0.0, timezone="Europe/Vienna"),
    location("newcomer", 89.9, 180.0),
]
STORED_LOCATIONS = [
    *CATALOG[:3],
    location("Twin", 10.9, 179.6, name="Old name"),
    CATALOG[4],
    location("retired", 10.5, 180.0),
]
CATALOG_IDS = [row["location_id"] for row in CATALOG]
ALL_IDS = [*CATALOG_IDS, "retired", "unknown"]

_READING_HOUR_PATTERNS = [
    list(range(24)),
    list(range(24)),
    [0, 1, 2.25, 3, 4, 22, 23, 23.5],
    [half_hour / 2 for half_hour in range(48)],
    [11],
    list(range(3, 21)),
]
_MALFORMED_BODIES = [
    "",
    "<html>down</html>",
    '{"response":{"hourly":',
    "[1]",
    "null",
    '{"a":1} trailing',
    '{"a":1},{}',
]
_MALFORMED_HOURLY_ARRAYS = [
    None,
    [],
    {},
    {"time": []},
    {"time": None},
    {"rain": [1]},
    {"time": ["x"], "rain": 5},
    {"rain": []},
]


def _date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def _generate_measures(
    rng: random.Random, temperature: float, precipitation: float
) -> dict:
    values = {
        name: rng.choice([0.0, 11.25, 89.0, 89.5, 117.0, 348.75, 360.0, 401.0])
        for name in MEASURE_NAMES
    }
    values |= {"temperature_c": temperature, "precipitation_mm": precipitation}
    values = {
        name: rng.choices([value, None, NAN], [18, 1, 1])[0]
        for name, value in values.items()
    }
    return values | {"weather_code": rng.choice([None, 0, 3, 61])}


def _generate_day_readings(
    rng: random.Random, day: date, hours: list[float]
) -> list[dict]:
    base_temp = rng.choice([-10.0, 18.0, 35.0, 36.0, 36.0, 36.0, 38.0, 38.0, 38.0, NAN])
    temp_offsets = rng.choice([[0.0], [-0.25, 0.0, 0.25], [-2.0, 0.0, 1.0, 2.0]])
    precip_values = rng.choice(
        [[0.0], [0.0], [0.0] * 9 + [0.25], [0.0, 2.5, 10.0, 10.25, -0.25], [NAN]]
    )
    return [
        {
            "timestamp": at(hour, day),
            **_generate_measures(
                rng, base_temp + rng.choice(temp_offsets), rng.choice(precip_values)
            ),
        }
        for hour in hours
    ]


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    periods = [
        (date(2024, 2, 27), 4),
        (date(2025, 2, 27), 3),
        (date(2025, 3, 29), 3),
        (date(2025, 12, 26), 16),
    ]
    return [
        {
            "location_id": location_id,
            **row,
            "ingested_at": rng.choice([None, at(47.9, day), at(48, day)]),
        }
        for location_id in ALL_IDS
        for period in periods
        for day in _date_range(*period)
        if rng.random() < 0.9
        for row in _generate_day_readings(rng, day, rng.choice(_READING_HOUR_PATTERNS))
    ]


def _generate_silver_rows(rng: random.Random, fact_rows: list[dict]) -> list[dict]:
    facts_by_key = {(row["location_id"], row["timestamp"]): row for row in fact_rows}
    rows = []
    for day in _date_range(date(2026, 1, 5), 7):
        for location_id in ALL_IDS if day.day < 10 else ALL_IDS[:3]:
            hours = rng.choice(
                [*_READING_HOUR_PATTERNS, [20, 23, 25, 27], [-2, 5], [1, 60]]
            )
            batch = _generate_day_readings(rng, day, hours)
            if rng.random() < 0.3:
                batch = [
                    facts_by_key.get((location_id, row["timestamp"]), row)
                    for row in batch
                ]
            if rng.random() < 0.15:
                batch.append({"timestamp": None})
            rows += [
                row | {"location_id": location_id, "business_date": day}
                for row in batch
            ]
    return rows


def _format_time_randomly(rng: random.Random, time: datetime) -> str:
    local_time = (time - timedelta(hours=3.5)).isoformat(timespec="minutes")
    return rng.choice(
        [
            time.isoformat(timespec="minutes"),
            time.isoformat() + "Z",
            local_time + "-03:30",
        ]
    )


def _generate_hourly_arrays(rng: random.Random, day: date, clean: bool) -> dict:
    hours = rng.choice(
        [[0, 1, 2, 3], [3, 1, 1, 0.5, 3], [22, 24, 25, 26], [1, 2], [0, 23]]
    )
    times = [_format_time_randomly(rng, at(hour, day)) for hour in hours]
    numeric_values = [0, 10.25, 35, 35.5, -10.5, 90, 118, 1e3]
    arrays = {
        name: [rng.choice([*numeric_values, None, "12.5", True, [1]]) for _ in times]
        for name in [*VARIABLE_NAMES, "dew_point_2m", "Rain"]
        if rng.random() < 0.85
    }
    arrays |= {
        "time": times,
        "temperature_2m": rng.choices(numeric_values, k=len(times)),
    }
    arrays["weather_code"] = rng.choices([0, 3.0, None, "3.5"], k=len(times))
    if not clean:
        name, values = rng.choice(
            [
                ("time", [None, "soon"]),
                ("weather_code", [1, 2.5]),
                ("temperature_2m", [None]),
            ]
        )
        arrays[name] = [rng.choice([value, *values]) for value in arrays[name]]
    return arrays


def _generate_response(rng: random.Random, day: date, clean: bool) -> dict:
    arrays = _generate_hourly_arrays(rng, day, clean)
    if not clean and rng.random() < 0.4:
        arrays = rng.choice([*_MALFORMED_HOURLY_ARRAYS, arrays | {"snow_depth": [1]}])
    return {"elevation": rng.choice([12, 12.5, "12", None]), "hourly": arrays}


def _generate_uploads(rng: random.Random) -> list[dict]:
    rows = []
    for day in _date_range(date(2026, 1, 8), 7):
        for location_id in ALL_IDS[1:] if day.day == 14 else ALL_IDS:
            for _ in range(rng.choice([1, 1, 2, 3])):
                clean = day.day in (10, 11, 12) or rng.random() < 0.3
                envelope = {
                    "location": {
                        "id": rng.choice([location_id, location_id, 7]),
                        "name": 'Nörth "End"',
                    },
                    "business_date": rng.choice([str(day), str(day), "2020-01-01"]),
                    "source": rng.choice(["archive", None, {"a": 1}]),
                    "response": _generate_response(rng, day, clean),
                    "_ingest_metadata": rng.choice(
                        [{"run_id": "r", "fetched_at": "2026-01-15T05:30:00"}, []]
                    ),
                }
                body = json.dumps(
                    envelope,
                    indent=rng.choice([None, 1]),
                    ensure_ascii=rng.random() < 0.5,
                )
                if not clean and rng.random() < 0.3:
                    body = rng.choice(_MALFORMED_BODIES)
                time = at(rng.choice([30, 31, 31.000001]), day)
                rows.append(
                    {
                        "location_id": location_id,
                        "business_date": day,
                        "uploaded_at": time,
                        "body": body,
                    }
                )
    rng.shuffle(rows)
    return [row | {"upload_id": i} for i, row in enumerate(rows)]


def _generate_archive_responses(rng: random.Random) -> list[dict]:
    rows = []
    for day in _date_range(date(2026, 1, 29), 5):
        for location_id in ALL_IDS[1:] if day.day == 2 else ALL_IDS:
            failures = [
                (None, None),
                (200, None),
                (None, "{}"),
                (400, "{}"),
                (200, rng.choice(_MALFORMED_BODIES)),
            ]
            responses = rng.choices(
                failures, k=rng.randint(0, 6 if day.day == 2 else 4)
            )
            for _ in range(rng.randint(0 if day.day == 2 else 1, 2)):
                responses.append(
                    (
                        rng.choice([200, 304]),
                        json.dumps(_generate_response(rng, day, clean=day.day != 29)),
                    )
                )
            batch_key = {"location_id": location_id, "business_date": day}
            rows += [
                batch_key
                | {
                    "requested_at": at(30.00001 + attempt // 2, day),
                    "http_status": status,
                    "body": body,
                }
                for attempt, (status, body) in enumerate(responses)
            ]
    return [row | {"response_id": i} for i, row in enumerate(rows)][::-1]


def _generate_raw_readings(rng: random.Random) -> list[dict]:
    def to_float_or_missing(value) -> float | None:
        return float(value) if type(value) in (int, float) else rng.choice([None, NAN])

    rows = []
    for day in _date_range(date(2024, 2, 28), 5):
        for location_id in ALL_IDS:
            arrays = _generate_hourly_arrays(rng, day, clean=rng.random() < 0.3)
            payload = [
                {
                    "location_id": location_id,
                    "business_date": day,
                    "pos": pos,
                    "time": time,
                }
                | {
                    name: to_float_or_missing(arrays[name][pos])
                    for name in VARIABLE_NAMES
                    if name in arrays
                }
                for pos, time in enumerate(arrays["time"])
            ]
            rows += payload * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_run_requests() -> list[dict]:
    target_lists = [
        None,
        None,
        "",
        " , ",
        "east",
        "twin,\tTwin\n,twin,EAST,,nowhere",
        "\u00a0pôle 1 ,retired,west",
    ]
    times = [
        at(hours, day)
        for day in _date_range(date(2026, 1, 9), 8)
        for hours in (0, 23.99)
    ]
    return [
        {
            "run_id": f"{time:%d%H}_{i}",
            "logical_time": time,
            "target_location_ids": targets,
        }
        for time in times
        for i, targets in enumerate(target_lists)
    ]


def build_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    fact_rows = _generate_fact_rows(rng)
    return {
        "location_catalog": CATALOG,
        "locations": STORED_LOCATIONS,
        "run_requests": _generate_run_requests(),
        "archive_responses": _generate_archive_responses(rng),
        "bronze_documents": _generate_uploads(rng),
        "raw_readings": _generate_raw_readings(rng),
        "silver_observations": _generate_silver_rows(rng, fact_rows),
        "hourly_observations": fact_rows,
    }
