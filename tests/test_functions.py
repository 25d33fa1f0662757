import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from isohyet.functions import geo, json, keys, numbers, times, units
from tests.support import NAN, make_df, collect_rows


def apply(spark, column_fn, sql_type, values):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark,
        {"place": "int", "x": sql_type},
        [{"place": index, "x": x} for index, x in enumerate(values)],
    )
    return [
        result
        for _, result in collect_rows(
            df.select("place", column_fn(col("x")).alias("result"))
        )
    ]


def assert_maps(spark, column_fn, sql_type, cases):
    assert (
        dict(zip(cases, apply(spark, column_fn, sql_type, cases), strict=True)) == cases
    )


@pytest.mark.parametrize(
    ("convert", "value", "expected"),
    [
        (units.celsius_to_fahrenheit, 20.0, 68.0),
        (units.celsius_to_fahrenheit, -40.0, -40.0),
        (units.mm_to_inches, 25.4, 1.0),
        (units.cm_to_inches, 2.54, 1.0),
        (units.kmh_to_mph, 36.0, 22.369356),
        (units.kmh_to_ms, 36.0, 10.0),
        (units.hpa_to_inhg, 1000.0, 29.53),
    ],
)
def test_unit_conversions(spark, convert, value, expected):
    assert apply(spark, convert, "double", [value, None]) == [
        pytest.approx(expected),
        None,
    ]


def test_timestamps_parse_as_utc_unless_offset_is_given(spark):
    noon = datetime(2026, 3, 14, 12)
    timestamp_strings = [
        "2026-03-14T12:00",
        "2026-03-14T12:00:00",
        "2026-03-14 12:00",
        "2026-03-14T12:00Z",
        "2026-03-14T14:00+02:00",
        "2026-03-14T08:30:00-03:30",
        "2026-03-15T01:00+13",
        "20260314T174500+0545",
        "2026-03-14T12",
    ]
    cases = dict.fromkeys(timestamp_strings, noon) | {
        "2026-03-14T12:00:00,25": noon.replace(microsecond=250000)
    }
    assert_maps(spark, times.parse_utc_timestamp, "string", cases)


def test_invalid_timestamps_parse_to_null(spark):
    invalid_inputs = [
        None,
        "",
        "soon",
        "now",
        "2026",
        "12:00",
        "T12:00",
        "2026-02-30T12:00",
        "2026-03-14T25:00",
        "1773489600",
    ]
    assert_maps(
        spark,
        times.parse_utc_timestamp,
        "string",
        dict.fromkeys([*invalid_inputs, "2026-03-14T12:00 Europe/Oslo"]),
    )


def test_timestamp_truncation_rounds_down_even_before_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert_maps(
        spark,
        times.utc_date,
        "timestamp",
        {before_epoch: date(1969, 12, 31), None: None},
    )
    assert_maps(
        spark, times.hour_start, "timestamp", {before_epoch: datetime(1969, 12, 31, 23)}
    )
    assert_maps(
        spark,
        times.business_date,
        "timestamp",
        {datetime(2026, 1, 1, 5, 30): date(2025, 12, 31)},
    )


def test_time_zone_falls_back_to_utc_without_exact_match(spark):
    invalid_zones = dict.fromkeys(
        [
            "asia/tokyo",
            "Asia/Tokyo ",
            "+02:00",
            "GMT+2",
            "PST",
            "Mars/Base",
            "Factory",
            "",
        ],
        "UTC",
    )
    valid_zones = {
        name: name
        for name in ["Asia/Kathmandu", "Etc/GMT+5", "Japan", "UTC", "EST5EDT"]
    }
    assert_maps(spark, times.zone_or_utc, "string", invalid_zones | valid_zones)


def test_rounding_matches_decimal_half_up_at_15_significant_digits(spark):
    rng = random.Random(3)
    midpoints = [(rng.randint(-(10**6), 10**6) + 0.5) / 100 for _ in range(300)]
    values = [
        2.6749999999999994,
        1.005,
        -0.001,
        1e12 + 0.125,
        *[rng.uniform(-100, 100) for _ in range(300)],
    ]
    values += [
        *midpoints,
        *[math.nextafter(x, 0) for x in midpoints],
        *[x * (1 - 1e-12) for x in midpoints],
    ]
    cases = {
        x: float(Decimal(f"{x:.14e}").quantize(Decimal("0.01"), ROUND_HALF_UP))
        for x in values
    }
    cases |= {None: None, 1e30: 1e30, math.inf: math.inf}
    rounded_col = numbers.round_decimal("x", 2)
    assert_maps(spark, lambda _: rounded_col, "double", cases)
    assert [
        str(value)
        for value in apply(spark, lambda _: rounded_col, "double", [NAN, -0.001])
    ] == ["nan", "0.0"]


def test_only_32_bit_integers_are_valid_codes(spark):
    values = [3.0, -0.0, 2.0**31 - 1, 3.5, 2.0**31, math.inf, NAN, None]
    assert apply(spark, numbers.whole_number, "double", values) == [
        3,
        0,
        2**31 - 1,
        None,
        None,
        None,
        None,
        None,
    ]
    assert (
        apply(spark, numbers.is_fractional, "double", values)
        == [False] * 3 + [True] * 3 + [False] * 2
    )


def test_parse_object_requires_exactly_one_valid_json_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\r\n']
    # Synthetic malformed inputs.
    invalid = [
        None,
        "",
        "[]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
    ]
    # Synthetic injection attempt that tries to close the JSON wrapper added during parsing.
    invalid.append('{"response":{"a":1}},"end of document"] junk')
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(
        spark, lambda text: json.parse_object(text).isNotNull(), "string", cases
    )


def test_get_number_array_accepts_only_json_numbers(spark):
    cases = {
        '{"a":[1,0.1,1e-7,null,-12345678901234567890]}': [
            1.0,
            0.1,
            1e-7,
            None,
            -12345678901234567890.0,
        ],
        '{"a":["1",true,[2],{"b":3},"NaN",4]}': [None] * 5 + [4.0],
        '{"a":"[1]"}': None,
        '{"A":[1]}': None,
    }
    assert_maps(
        spark,
        lambda text: json.get_number_array(json.parse_object(text), "$.a"),
        "string",
        cases,
    )


def test_equivalent_objects_have_same_canonical_json(spark):
    equivalent_docs = [
        '{"r":{"b":[100,2],"a":{"y":"é","x":1}}}',
        '{"z":0, "r": {"a":{"x":1.0,"y":"\\u00e9"}, "b":[1e2,2.00]}}',
    ]
    cases = dict.fromkeys(equivalent_docs, '{"a":{"x":1,"y":"é"},"b":[100,2]}') | {
        '{"r":[1]}': None,
        "{}": None,
    }
    assert_maps(
        spark,
        lambda text: json.get_canonical_object(json.parse_object(text), "$.r"),
        "string",
        cases,
    )


def test_canonical_json_normalizes_number_formats(spark):
    variants_by_canonical = {
        "0.00025": ["2.5e-4", "0.000250", "25E-5"],
        "10000000": ["1e7", "10000000.0", "0.1e+8"],
        "-123456789.5": ["-1.234567895e8"],
        "1" + "0" * 30: ["1e30"],
        "0": ["-0.0", "0e0", "-0e0"],
        r'"1.0E7, \"2.0]"': [],
    }
    cases = {
        f'{{"r":{{"a":[{x}]}}}}': f'{{"a":[{canonical}]}}'
        for canonical, variants in variants_by_canonical.items()
        for x in [canonical, *variants]
    }
    assert_maps(
        spark,
        lambda text: json.get_canonical_object(json.parse_object(text), "$.r"),
        "string",
        cases,
    )


def test_bronze_keys_round_trip(spark):
    location_ids = ["plain", "a b/ç%s.json", "location=x"]

    def build_key(location_id):
        return keys.bronze_key(location_id, lit(date(2025, 12, 31)))

    assert (
        apply(spark, build_key, "string", location_ids)[0]
        == "climate_hourly_bronze/location=plain/2025/20251231.json"
    )
    assert (
        apply(
            spark,
            lambda x: keys.extract_location_id(build_key(x)),
            "string",
            location_ids,
        )
        == location_ids
    )
    assert (
        apply(spark, lambda x: keys.key_date(build_key(x)), "string", location_ids)
        == [date(2025, 12, 31)] * 3
    )
    assert apply(
        spark, keys.key_date, "string", ["notes.json", "location=a/2025/20251399.json"]
    ) == [None, None]


def test_distance_across_antimeridian(spark):
    def make_equator_point(longitude):
        return struct(lit(0.0).alias("latitude"), longitude.alias("longitude"))

    origin = make_equator_point(lit(179.5))
    distances = apply(
        spark,
        lambda x: geo.distance_km(origin, make_equator_point(x)),
        "double",
        [-179.5, -0.5],
    )
    assert distances == pytest.approx([6371 * math.pi / 180, 6371 * math.pi])
