"""Requesting series histories from the observations service.

``fetch_series`` sends one request per series from inside Spark tasks
(``mapInPandas``) and stores every response, good or bad, as a ``payloads``
row: status, body and a transport error text.  Requests are a side effect, so
the rows are written first and all later steps read the written table; no
later action sends a request again.  The number of partitions caps how many
requests run at once, which is how a rate limit is respected, and a request
that the service turns away for now (429 or 503) is repeated after a pause.

The transport is a plain function ``row -> (http_status, body, error)``, so
the same job runs against the live service (``http_transport``) or against
recorded responses.  Request URLs carry the API key in the query string, so
error texts never include the URL.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.sources.store import write_table

PAYLOAD_SCHEMA = (
    "fetch_id long, series_id string, requested_at timestamp, fetched_at timestamp, "
    "http_status int, body string, error string"
)

Transport = Callable[[dict], tuple]


def http_transport(base_url: str, api_key: str, timeout: float = 10.0) -> Transport:
    """Transport for the live service: full history, ascending, as JSON."""

    def send(row: dict) -> tuple:
        query = urllib.parse.urlencode(
            {"series_id": row["series_id"], "api_key": api_key, "file_type": "json", "sort_order": "asc"}
        )
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else None
            return exc.code, body, f"{exc.code} {exc.reason}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: transport failed"

    return send


# Answers that ask the client to come back later.
RETRY_STATUS = (429, 503)
# Responses handed on together; a body may hold a whole daily history.
_BATCH = 16


def _answer(transport: Transport, row: dict, attempts: int, pause: float) -> tuple:
    """The response to one request; a transport that raises counts as one that failed."""
    for attempt in range(attempts):
        try:
            response = transport(row)
        except Exception as exc:
            response = None, None, f"{type(exc).__name__}: transport failed"
        if response[0] not in RETRY_STATUS or attempt == attempts - 1:
            return response
        time.sleep(pause * 2**attempt)


def fetch_series(
    ids: DataFrame,
    transport: Transport,
    path: str,
    at: datetime | None = None,
    max_parallel: int = 8,
    attempts: int = 3,
    pause: float = 1.0,
) -> DataFrame:
    """Request each ``series_id`` of ``ids`` once and store one ``payloads`` row for each under ``path``.

    The transport sees all columns of ``ids``.  Rows bear the clock's time, or
    ``at`` when given, which dates a whole run alike.  A request answered with
    429 or 503 is tried up to ``attempts`` times, after ``pause`` seconds and
    then twice as long each time; the last answer is stored.  ``fetch_id``
    follows from the series and the run's start, so a repeated task writes the
    same ids.
    """
    columns = PAYLOAD_SCHEMA.replace(",", "").split()[::2]
    started = at or datetime.now(timezone.utc)

    def run(batches):
        def rows(pdf):
            for row in pdf.to_dict("records"):
                fetch_id = row.pop("_fetch_id")
                requested = at or datetime.now(timezone.utc)
                status, body, error = _answer(transport, row, attempts, pause)
                fetched = None if status is None else at or datetime.now(timezone.utc)
                yield fetch_id, row["series_id"], requested, fetched, status, body, error

        for pdf in batches:
            for start in range(0, len(pdf), _BATCH):
                frame = pd.DataFrame(rows(pdf.iloc[start : start + _BATCH]), columns=columns)
                yield frame.astype({"http_status": "Int32"})

    run_id = F.lit(int(started.timestamp() * 1_000_000))
    requests = ids.dropDuplicates(["series_id"]).withColumn("_fetch_id", F.shiftrightunsigned(F.xxhash64("series_id", run_id), 1))
    return write_table(requests.repartition(max_parallel, "series_id").mapInPandas(run, PAYLOAD_SCHEMA), path)
