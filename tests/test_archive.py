"""Archive client tests. All responses are stubbed with synthetic data, and no network requests are made."""

import io
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlsplit

import pytest

from isohyet.errors import ArchiveUnavailable
from isohyet.plans.collect import collect
from isohyet.plans.run import start_run
from isohyet.sources.archive import LiveArchive
from isohyet.sources.archive_client import ArchiveClient, http_get
from isohyet.variables import VARIABLE_NAMES
from tests.support import DAY, make_catalog_df, day, location, collect_rows

URL = "https://archive.invalid/v1"


def make_scripted_client(*responses):
    """Return a client that receives ``responses`` in order, plus lists recording its requests and sleep durations."""
    requests, sleeps = [], []

    def fake_get(url, timeout_seconds):
        response = responses[len(requests)]
        requests.append((dict(parse_qsl(urlsplit(url).query)), timeout_seconds))
        if isinstance(response, Exception):
            raise response
        return response

    return ArchiveClient(URL, get=fake_get, sleep=sleeps.append), requests, sleeps


def test_throttles_after_successful_request():
    client, requests, sleeps = make_scripted_client((200, "{}"))
    result = client.fetch_day(1.5, -2.5, DAY, ["rain", "snowfall"])
    assert (result["error"], result["attempts"], result["body"], sleeps) == (
        None,
        1,
        "{}",
        [1.5],
    )
    ((query_params, timeout_seconds),) = requests
    assert timeout_seconds == 60
    assert (
        query_params.items()
        >= {"latitude": "1.5", "longitude": "-2.5", "hourly": "rain,snowfall"}.items()
    )
    assert query_params["start_date"] == query_params["end_date"] == "2026-03-14"


def test_retries_all_failure_types_with_exponential_backoff():
    client, _, sleeps = make_scripted_client(
        TimeoutError(), (429, "{}"), (200, "<html>"), (200, '{"a":NaN}'), (200, "{}")
    )
    result = client.fetch_day(0, 0, DAY, ["rain"])
    assert (result["error"], result["attempts"], result["backoff_seconds"]) == (
        None,
        5,
        75,
    )
    assert sleeps == [5, 10, 20, 40, 1.5]


def test_stops_after_five_failures_without_final_backoff():
    client, requests, sleeps = make_scripted_client(
        *[(500, "")] * 4, (503, ""), (200, "{}")
    )
    assert client.fetch_day(0, 0, DAY, ["rain"])["error"] == "HTTP 503"
    assert (len(requests), sleeps) == (5, [5, 10, 20, 40])


def test_http_get_returns_error_status_instead_of_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "slow down", None, io.BytesIO(b"busy"))

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(URL, 1) == (429, "busy")


def test_fetches_nothing_when_health_check_fails(spark, lake):
    client, requests, _ = make_scripted_client((502, ""))
    with pytest.raises(ArchiveUnavailable, match="HTTP 502"):
        collect(
            start_run(lake, make_catalog_df(spark, "a"), dates=[DAY]),
            LiveArchive(client),
        )
    assert (len(requests), lake.bronze.version().number) == (1, 0)


def test_executors_fetch_each_location_and_date_once(spark, lake, tmp_path):
    log_path = str(tmp_path / "requests")

    def fake_get(url, timeout_seconds):
        request = dict(parse_qsl(urlsplit(url).query))
        with open(log_path, "a") as log_file:
            log_file.write(request["latitude"] + "\n")
        return (
            (500, "")
            if request["latitude"] == "2.0"
            else (200, json.dumps({"echo": request}))
        )

    catalog_df = make_catalog_df(
        spark, location("up", latitude=1.0), location("down", latitude=2.0)
    )
    archive = LiveArchive(ArchiveClient(URL, get=fake_get, sleep=lambda seconds: None))
    report = collect(start_run(lake, catalog_df, dates=[DAY, day(1)]), archive)

    stored = {
        row.business_date: json.loads(row.body)["response"]["echo"]
        for row in lake.bronze.read().collect()
    }
    assert {date: echo["start_date"] for date, echo in stored.items()} == {
        DAY: str(DAY),
        day(1): str(day(1)),
    }
    assert stored[DAY]["hourly"] == ",".join(VARIABLE_NAMES)
    assert ("down", DAY, "fetch_failed", "HTTP 500") in collect_rows(
        report.issues.drop("run_id", "started_at", "stage")
    )
    assert (
        sorted((tmp_path / "requests").read_text().split())
        == ["0.0"] + ["1.0"] * 2 + ["2.0"] * 10
    )
