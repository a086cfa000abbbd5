"""Runs against a made-up observations service that notes every request."""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from builders import catalog
from macrolens.plans import service
from macrolens.sources import snapshots as snap
from macrolens.sources.fetch import PAYLOAD_SCHEMA, fetch_series

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
STORE = "series_id string, fetched_at timestamp, records array<struct<date:string,value:string>>"


def _body(*values):
    return json.dumps({"observations": [{"date": f"2020-{k + 1:02d}-01", "value": v} for k, v in enumerate(values)]})


class Service:
    """Answers by series id; every request leaves a file, as tasks run in other processes."""

    def __init__(self, folder: str, answers: dict):
        self.folder, self.answers = folder, answers
        os.makedirs(folder)

    def __call__(self, row: dict) -> tuple:
        sid = row["series_id"]
        nth = self.requests()[sid]
        open(os.path.join(self.folder, f"{sid}.{uuid.uuid4().hex}"), "w").close()
        answers = self.answers.get(sid, [(404, None, "404 Not Found")])
        answer = answers[min(nth, len(answers) - 1)]
        if isinstance(answer, Exception):
            raise answer
        return answer

    def requests(self) -> Counter:
        return Counter(name.split(".")[0] for name in os.listdir(self.folder))


def test_each_response_is_requested_once_and_stored(spark, scratch):
    busy, down = (429, None, "429 Too Many Requests"), (503, None, "503 Service Unavailable")
    api = Service(f"{scratch}/api", {
        "OK": [(200, _body("1"), None)], "BUSY": [busy, down, (200, _body("2"), None)], "DOWN": [down],
        "BROKEN": [ValueError("https://example.org/?api_key=secret")],
    })
    ids = spark.createDataFrame([(s,) for s in ("OK", "OK", "BUSY", "DOWN", "BROKEN", "NONE")], "series_id string")
    stored = fetch_series(ids, api, f"{scratch}/responses", max_parallel=2, pause=0)
    rows = {r.series_id: r for r in stored.collect()}
    assert stored.count() == len(rows) == len({r.fetch_id for r in rows.values()}) == 5
    assert api.requests() == {"OK": 1, "BUSY": 3, "DOWN": 3, "BROKEN": 1, "NONE": 1}  # two more reads sent nothing
    assert {s: r.http_status for s, r in rows.items()} == {"OK": 200, "BUSY": 200, "DOWN": 503, "BROKEN": None, "NONE": 404}
    assert rows["BROKEN"].fetched_at is None and rows["OK"].fetched_at is not None
    assert rows["BROKEN"].error == "ValueError: transport failed"


@pytest.fixture
def inputs(spark):
    old = [("2020-01-01", "1")]
    rows = [("FRESH", AS_OF - timedelta(hours=1), old), ("STALE", AS_OF - timedelta(days=2), old), ("FAILS", AS_OF - timedelta(days=2), old),
            ("BAD", AS_OF - timedelta(days=2), old), ("EXTRA", AS_OF - timedelta(days=9), None)]
    names = ["FRESH", "STALE", "FAILS", "BAD", "NEW", "GONE"]
    listed = catalog(spark, [(s, s, s, "Index", "c", None, None, k) for k, s in enumerate(names)])
    return listed, spark.createDataFrame(rows, STORE), spark.createDataFrame([], PAYLOAD_SCHEMA)


def _answers():
    return {
        "STALE": [(200, _body("2", "3"), None)], "NEW": [(200, _body("7"), None)], "BAD": [(200, _body("7", "x"), None)],
        "FAILS": [(500, "<html>", "500 Server Error")], "GONE": [TimeoutError()],
    }


def test_a_run_fetches_stores_and_cleans(spark, scratch, inputs):
    api = Service(f"{scratch}/api", _answers())
    run = service.refresh_from_service(*inputs, api, f"{scratch}/one", AS_OF, pause=0)
    values = lambda obs: sorted((r.series_id, str(r.date), r.value) for r in obs.collect())
    expected = [("FAILS", "2020-01-01", 1.0), ("FRESH", "2020-01-01", 1.0), ("NEW", "2020-01-01", 7.0), ("STALE", "2020-01-01", 2.0), ("STALE", "2020-02-01", 3.0)]
    assert values(run.observations) == expected
    assert api.requests() == {s: 1 for s in ("STALE", "FAILS", "BAD", "NEW", "GONE")}
    assert {r.series_id: r.reason for r in run.load_status.collect()} == {"FRESH": None, "STALE": None, "FAILS": None, "NEW": None, "BAD": "bad_value", "EXTRA": "empty"}

    again = service.refresh_from_service(inputs[0], run.snapshots, run.payloads, api, f"{scratch}/two", AS_OF, pause=0)
    assert values(again.observations) == expected
    assert api.requests() == {"STALE": 1, "BAD": 1, "NEW": 1, "FAILS": 2, "GONE": 2}  # only what is still stale

    forced = service.refresh_from_service(inputs[0], run.snapshots, run.payloads, api, f"{scratch}/three", AS_OF + timedelta(hours=1), force=True, pause=0)
    assert values(forced.observations) == expected
    assert api.requests()["FRESH"] == 1 and forced.responses.count() == 6


def test_owners_learn_of_changed_cards(spark, scratch, inputs):
    lists = spark.createDataFrame([(1, "ann", 5), (2, "bo", None), (3, "cy", 1)], "watchlist_id long, owner string, lookback_years int")
    members = [(1, "STALE", 1), (1, "STALE", 2), (1, "FRESH", 3), (2, "NEW", 1), (2, "BAD", 2), (2, "FAILS", 3), (3, "UNKNOWN", 1)]
    chosen = spark.createDataFrame(members, "watchlist_id long, series_id string, position int")
    api = Service(f"{scratch}/api", _answers())
    run, changed = service.scheduled_update(*inputs, lists, chosen, api, f"{scratch}/one", as_of=AS_OF, pause=0)
    found = {(r.watchlist_id, r.series_id): (r.owner, r.change, r.old_label, r.new_label) for r in changed.collect()}
    assert found == {(1, "STALE"): ("ann", "changed", "Jan 2020", "Feb 2020"), (2, "NEW"): ("bo", "new", None, "Jan 2020"), (2, "BAD"): ("bo", "gone", "Jan 2020", None)}
    _, none = service.scheduled_update(inputs[0], run.snapshots, run.payloads, lists, chosen, api, f"{scratch}/two", as_of=AS_OF, pause=0)
    assert none.collect() == []
