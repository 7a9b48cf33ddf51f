"""Fetching payloads from a remote API, one request per key, on executors.

Keys are de-duplicated and spread over a fixed number of partitions, which
also caps concurrent requests.  Each task calls ``fetcher(key)`` for its keys
and emits ``(key, http_status, body, fetched_at)``; a failed request yields
a NULL status and body (or raises, with ``on_error="raise"``).  Land the
result before reusing it, so a recomputed plan does not repeat requests.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "key string, http_status int, body string, fetched_at timestamp"

# Public current-weather endpoint and its query forms: by city name, city id or coordinates.
WEATHER_URL = "https://api.openweathermap.org/data/2.5/weather"


class HttpWeatherFetcher:
    """Fetch current weather by city name (``q``), id (``id``) or ``"lat,lon"`` (``coords``)."""

    def __init__(self, api_key: str, by: str = "q", timeout: float = 10.0, base_url: str = WEATHER_URL):
        self.api_key, self.by, self.timeout, self.base_url = api_key, by, timeout, base_url

    def url(self, key: str) -> str:
        if self.by == "coords":
            lat, lon = key.split(",")
            params = {"lat": lat.strip(), "lon": lon.strip()}
        else:
            params = {self.by: key}
        params["appid"] = self.api_key
        return f"{self.base_url}?{urllib.parse.urlencode(params)}"

    def __call__(self, key: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(self.url(key), timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def fetch_payloads(keys: DataFrame, key_col: str, fetcher: Callable[[str], tuple[int, str]],
                   partitions: int = 8, on_error: str = "null") -> DataFrame:
    """One fetch per distinct non-NULL key, run in ``partitions`` parallel tasks."""
    distinct = keys.select(F.col(key_col).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()

    def run(batches):
        for pdf in batches:
            out = []
            for key in pdf["key"]:
                now = dt.datetime.now(dt.timezone.utc)
                try:
                    status, body = fetcher(key)
                except Exception:
                    if on_error == "raise":
                        raise
                    status, body = None, None
                out.append((key, status, body, now))
            yield pd.DataFrame(out, columns=["key", "http_status", "body", "fetched_at"])

    return distinct.repartition(partitions, "key").mapInPandas(run, FETCH_SCHEMA)

