"""Tests for document and row validation rules and the data quality gates that enforce them."""

import hashlib
import json
from datetime import datetime

import pytest

from isohyet import schemas
from isohyet.errors import GateError
from isohyet.operators import constraints, documents, partitions, readings
from isohyet.queries import documents as document_queries
from isohyet.session import configure_session
from isohyet.sources.inputs import read_catalog
from tests.support import (
    DAY,
    NAN,
    at,
    make_catalog_df,
    make_df,
    hourly,
    location,
    collect_rows,
    run_sql,
    upload,
)


def assess_uploads(spark, payloads):
    uploads = [
        upload(upload_id, "a", DAY, payload)
        for upload_id, payload in enumerate(payloads)
    ]
    return documents.validate_documents(
        make_df(configure_session(spark), schemas.UPLOADS, uploads)
    )


def make_raw_readings_df(spark, location_id, **series):
    columns = hourly(hours=range(len(next(iter(series.values())))), **series)
    rows = [
        {
            "location_id": location_id,
            "business_date": DAY,
            "pos": pos,
            **dict(zip(columns, values, strict=True)),
        }
        for pos, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return make_df(spark, schemas.RAW_READINGS, rows)


def test_first_matching_rule_determines_verdict(spark):
    # The malformed documents are synthetic test data.
    cases = [
        ('{"response":', "unparsable"),
        ({}, "empty"),
        ({"time": [], "rain": []}, "empty"),
        (hourly(rain=[1.0]), "ragged"),
        ({"rain": [1.0], "snowfall": 1.0}, "ragged"),
        ({"rain": [1.0]}, "no_time"),
        (hourly(temperature_2m=[None] * 13 + [1] * 11, weather_code=0.5), "null_gate"),
        ({"time": ["2026-03-14T00:00"], "Temperature_2m": [1]}, "null_gate"),
        (hourly(temperature_2m=[None] * 12 + [1] * 12), "ok"),
        (
            hourly(hours=[0, 1], weather_code=[1, 0.5], time=["x", "2026-03-14T00:00"]),
            "bad_code",
        ),
        (hourly(hours=[0, 0], weather_code=[1, 0.5]), "ok"),
        (hourly(hours=[0, 1], time=["x", None]), "bad_time"),
        (
            '{"response":{"hourly":{"time":[],"time":["2026-03-14T00:00"],"temperature_2m":[1]}}}',
            "ok",
        ),
    ]
    verdicts = collect_rows(
        assess_uploads(spark, [payload for payload, _ in cases]), "upload_id", "verdict"
    )
    assert verdicts == list(enumerate(verdict for _, verdict in cases))


def test_timestamp_deduplication_keeps_first_occurrence(spark):
    timestamps = [
        "2026-03-14T01:00",
        "x",
        "2026-03-14T00:00",
        "2026-03-14T03:00+02:00",
        None,
    ]
    silver_df = documents.silver_rows(
        assess_uploads(
            spark, [{"time": timestamps, "temperature_2m": [10, 11, 12, 13, 14]}]
        )
    )
    assert collect_rows(silver_df, "timestamp", "temperature_c") == [
        (at(0), 12.0),
        (at(1), 10.0),
        (None, 11.0),
    ]


def test_document_with_per_second_readings_is_not_truncated(spark):
    timestamps = [
        at(second / 3600).isoformat(timespec="seconds") for second in range(86400)
    ]
    validated_df = assess_uploads(
        spark,
        [{"time": timestamps[::-1] + timestamps[:10], "temperature_2m": [1.5] * 86410}],
    )
    assert collect_rows(validated_df.select("verdict", "raw_rows", "kept_rows")) == [
        ("ok", 86410, 86400)
    ]
    assert collect_rows(
        documents.silver_rows(validated_df).groupBy().sum("temperature_c")
    ) == [(1.5 * 86400,)]


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
def test_fingerprints_match_if_and_only_if_responses_match(spark, data_dirs, tables):
    def canonicalize(body):
        try:
            response = json.loads(
                body, parse_int=float, parse_float=lambda text: float(text) + 0.0
            )["response"]
        except (ValueError, TypeError, KeyError):
            return None
        return json.dumps(response, sort_keys=True)

    uploads = collect_rows(
        run_sql(data_dirs[tables], "FROM bronze_documents"),
        "upload_id",
        *schemas.BATCH_KEY,
        "body",
    )
    first_upload_ids, response_digests = {}, set()
    for (upload_id, *batch_key, body), row in zip(
        uploads,
        collect_rows(document_queries.payload_fingerprint(spark, data_dirs[tables])),
        strict=True,
    ):
        first_upload_id = canonicalize(body) and first_upload_ids.setdefault(
            (*batch_key, canonicalize(body)), upload_id
        )
        assert row[3:] == (
            hashlib.sha256(body.encode()).hexdigest(),
            canonicalize(body) and row[4],
            first_upload_id,
        )
        response_digests.add((canonicalize(body), row[4]))
    assert (
        len(response_digests)
        == len({text for text, _ in response_digests})
        == len({digest for _, digest in response_digests})
    )


def test_envelope_contains_full_response_and_lineage(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    catalog = {
        row["location_id"]: row
        for row in run_sql(data_dir, "FROM location_catalog").to_pylist()
    }
    responses = collect_rows(
        run_sql(
            data_dir,
            "SELECT location_id, business_date, requested_at, body FROM archive_responses",
        )
    )
    uploads = collect_rows(document_queries.bronze_envelope(spark, data_dir))
    assert uploads
    for location_id, business_date, fetched_at, body in uploads:
        envelope = json.loads(body)
        assert {"location_id": envelope["location"].pop("id")} | envelope[
            "location"
        ] == catalog[location_id]
        assert (
            location_id,
            business_date,
            fetched_at,
            json.dumps(envelope["response"]),
        ) in responses
        assert (envelope["business_date"], envelope["source"]) == (
            str(business_date),
            "weather-archive",
        )
        assert envelope["_ingest_metadata"] == {
            "run_id": "replay",
            "dataset": "climate_hourly_weather",
            "location_id": location_id,
            "business_date": str(business_date),
            "fetched_at": fetched_at.isoformat(timespec="microseconds"),
        }


def test_json_scan_derives_batch_key_from_file_path(spark, tmp_path):
    files = {
        "location=pôle 1/2026/20260314.json": json.dumps(
            {"location": {"id": "pôle 1"}, "business_date": "2026-03-14"}, indent=2
        ),
        # Synthetic HTML error page in place of a JSON document.
        "location=b%41/2026/20260314.json": "<html>down</html>",
        "old/location=void/2026/20260314.json": "",
        "notes.json": "{}",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    scanned_df = document_queries.bronze_json_scan(
        spark, "", document_folder=str(tmp_path)
    )
    assert collect_rows(scanned_df, *schemas.BATCH_KEY, "parsed", "matches_path") == [
        ("b%41", DAY, False, False),
        ("pôle 1", DAY, True, True),
        ("void", DAY, False, False),
    ]


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(ValueError, match="time, location_id"):
        readings.standardize(
            make_raw_readings_df(spark, "a", rain=[1.0]).drop("time", "location_id")
        )


def test_missing_variables_become_null_and_invalid_codes_are_reported(spark):
    raw_df = make_raw_readings_df(spark, "good", weather_code=[3.0, NAN]).union(
        make_raw_readings_df(spark, "bad", weather_code=[3.0, 3.5])
    )
    result = readings.standardize(raw_df.drop("pressure_msl"))
    assert result.rows.dtypes == list(schemas.silver().items())
    valid_rows = collect_rows(
        result.rows, "location_id", "weather_code", "pressure_hpa"
    )
    assert valid_rows == [("good", 3, None), ("good", None, None)]
    assert collect_rows(result.rejected_payloads) == [("bad", DAY)]


def test_null_ratio_check_allows_half_nulls_and_reports_failing_batches(spark):
    half_null_df = readings.parse_readings(
        make_raw_readings_df(spark, "half", temperature_2m=[1.0, NAN])
    )
    mostly_null_df = readings.parse_readings(
        make_raw_readings_df(spark, "most", temperature_2m=[1.0, NAN, None])
    )
    readings.enforce_null_ratio(half_null_df)
    with pytest.raises(GateError, match=r"temperatures: most 2026-03-14 \(all"):
        readings.enforce_null_ratio(half_null_df.union(mostly_null_df))


def test_constraint_check_reports_all_violations(spark):
    def make_silver_df(*rows):
        columns = [*schemas.BATCH_KEY, "timestamp"]
        return make_df(
            spark,
            schemas.silver(),
            [dict(zip(columns, row, strict=True)) for row in rows],
        )

    constraints.enforce_constraints(
        make_silver_df(("a", DAY, at(0))), make_catalog_df(spark, "a")
    )
    invalid_df = make_silver_df(
        ("a", DAY, at(0)), ("a", DAY, at(0)), ("a", DAY, None), ("A", DAY, at(0))
    )
    with pytest.raises(
        GateError, match="A .* foreign_key 1; a .* not_null 1; a .* primary_key 2"
    ):
        constraints.enforce_constraints(invalid_df, make_catalog_df(spark, "a"))


def test_location_constraints_reject_duplicate_ids_and_null_required_attributes(spark):
    catalog_df = make_catalog_df(
        spark,
        "twice",
        "twice",
        location("lost", latitude=None),
        location("fine", country=None),
    )
    with pytest.raises(
        GateError, match=r"locations: lost not_null; twice primary_key \(all"
    ):
        constraints.enforce_location_constraints(catalog_df)


def test_completeness_check_truncates_message_and_persists_all_missing_partitions(
    spark,
):
    catalog_df = make_catalog_df(spark, *[f"site_{index:02d}" for index in range(26)])
    requests = [
        {
            "run_id": run_id,
            "logical_time": datetime(2026, 3, 15),
            "target_location_ids": targets,
        }
        for run_id, targets in [("all", None), ("one", "site_00")]
    ]
    runs_df = make_df(spark, schemas.RUN_REQUESTS, requests)
    layers = {
        "bronze": make_df(spark, schemas.UPLOADS, [upload(1, "site_00", DAY, "")])
    }
    partitions.require_complete_partitions("one", runs_df, catalog_df, layers)
    with pytest.raises(
        GateError,
        match=r"lacks: bronze site_01 2026-03-14; .* and 5 more \(all listed in ",
    ) as exc_info:
        partitions.require_complete_partitions("all", runs_df, catalog_df, layers)
    findings_df = spark.read.parquet(
        str(exc_info.value).rpartition(" in ")[2].rstrip(")")
    )
    expected = [("bronze", f"site_{index:02d}", DAY) for index in range(1, 26)]
    assert (
        collect_rows(exc_info.value.findings) == collect_rows(findings_df) == expected
    )


def test_catalog_positions_are_globally_ordered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    location_ids = [f"{letter}{index}" for letter in "aZé𝒳" for index in range(50)]
    runs_df = make_df(
        spark, schemas.RUN_REQUESTS, [{"run_id": "all", "logical_time": at(0)}]
    )
    targets_df = partitions.resolve_target_locations(
        runs_df, make_catalog_df(spark, *location_ids)
    )
    assert collect_rows(targets_df, "position", "location_id") == list(
        enumerate(sorted(location_ids), start=1)
    )


def test_csv_catalog_preserves_text_and_validates_header(spark, tmp_path):
    line = 'a,"Town, ""Upper"" ",1.5,2.5,UTC,,\n'
    (tmp_path / "good.csv").write_text(",".join(schemas.LOCATIONS) + "\n" + line)
    (tmp_path / "swapped.csv").write_text(
        "location_id,name,longitude,latitude,timezone,country,elevation\n" + line
    )
    catalog_df = read_catalog(spark, f"{tmp_path}/good.csv")
    assert collect_rows(catalog_df) == [
        ("a", 'Town, "Upper" ', 1.5, 2.5, "UTC", None, None)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_catalog(spark, f"{tmp_path}/swapped.csv").collect()
