"""HTTP client for the weather archive. Depends only on the standard library."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

NO_RESPONSE = "no response"
NOT_AN_OBJECT = "body is no JSON object"


@dataclass(frozen=True)
class RetryRule:
    """Retry, timeout and throttling settings for archive requests. The backoff doubles after each failed attempt."""

    attempts: int = 5
    first_wait_seconds: int = 5
    timeout_seconds: float = 60
    pause_after_success_seconds: float = 1.5

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A fetch needs at least one attempt")

    def waits(self) -> list[int]:
        """Return the backoff delay in seconds before each attempt."""
        return [
            0,
            *[self.first_wait_seconds * 2**retry for retry in range(self.attempts - 1)],
        ]


RETRY_RULE = RetryRule()


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode(errors="replace")


def _get_response_error(status: int, body: str) -> str | None:
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    if status >= 400:
        return f"HTTP {status}"
    try:
        return (
            None
            if isinstance(json.loads(body, parse_constant=reject_constant), dict)
            else NOT_AN_OBJECT
        )
    except (ValueError, RecursionError):
        return NOT_AN_OBJECT


@dataclass(frozen=True)
class ArchiveClient:
    url: str
    rule: RetryRule = RETRY_RULE
    get: Callable[[str, float], tuple[int, str]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def probe(self) -> str | None:
        """Send a single health check request for a date known to be in the archive, and return the error, if any."""
        return self._call(
            self._address(0.0, 0.0, date(2024, 1, 1), ["temperature_2m"])
        )["error"]

    def fetch_day(
        self, latitude: float, longitude: float, day: date, variables: Sequence[str]
    ) -> dict[str, Any]:
        """Fetch one day with retries and return the outcome of the final attempt. ``error`` is None on success."""
        url = self._address(latitude, longitude, day, variables)
        total_backoff = 0
        for attempt, delay in enumerate(self.rule.waits(), start=1):
            if delay:
                self.sleep(delay)
                total_backoff += delay
            outcome = self._call(url) | {
                "attempts": attempt,
                "backoff_seconds": total_backoff,
            }
            if outcome["error"] is None:
                self.sleep(self.rule.pause_after_success_seconds)
                break
        return outcome

    def _call(self, url: str) -> dict[str, Any]:
        requested_at = datetime.now(UTC)
        try:
            status, body = self.get(url, self.rule.timeout_seconds)
            error = _get_response_error(status, body)
        except (OSError, http.client.HTTPException) as exc:
            status, body, error = None, None, f"{NO_RESPONSE}: {exc}"
        return {
            "http_status": status,
            "fetched_at": requested_at,
            "error": error,
            "body": body,
        }

    def _address(
        self, latitude: float, longitude: float, day: date, variables: Sequence[str]
    ) -> str:
        # Request a single UTC day, using the same units as the variable definitions.
        query_params = {
            "latitude": latitude,
            "longitude": longitude,
            "start_date": day,
            "end_date": day,
            "hourly": ",".join(variables),
            "timezone": "GMT",
            "temperature_unit": "celsius",
            "wind_speed_unit": "kmh",
            "precipitation_unit": "mm",
        }
        return (
            self.url
            + ("&" if "?" in self.url else "?")
            + urllib.parse.urlencode(query_params, safe=",")
        )
