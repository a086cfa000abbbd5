from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from builders import catalog, obs, union
from macrolens.plans import reports
from macrolens.sources import snapshots as snap

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def test_correlation_report_needs_three_series(spark):
    a = obs(spark, "a", date(2020, 1, 1), [1, 2, 3, 4])
    b = obs(spark, "b", date(2020, 1, 1), [2, 1, 4, 3])
    cat = catalog(spark, [("a", "n", "Same", "%", "c", None, None, 1), ("b", "n", "Same", "%", "c", None, None, 2)])
    assert reports.correlation_report(union(a, b), cat).count() == 0
    c = obs(spark, "c", date(2020, 1, 1), [5, 3, 4, 1])
    out = reports.correlation_report(union(a, b, c), cat).collect()
    assert len(out) == 9
    assert {r["label_a"] for r in out} == {"Same", "c"}


# Made-up service responses for the tests.
def _body(records):
    return json.dumps({"count": len(records), "observations": [dict(r, realtime_start="x") for r in records]})


PAYLOAD_SCHEMA = (
    "fetch_id long, series_id string, requested_at timestamp, fetched_at timestamp, "
    "http_status int, body string, error string"
)


def _payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def _store(spark, rows):
    return spark.createDataFrame(rows, "series_id string, fetched_at timestamp, records array<struct<date:string,value:string>>")


def test_freshness_boundary(spark):
    cat = catalog(spark, [(s, "n", s, "%", "c", None, None, i) for i, s in enumerate(["F", "S", "N"])])
    store = _store(
        spark,
        [
            ("F", AS_OF - timedelta(hours=11, minutes=59, seconds=59), []),
            ("S", AS_OF - timedelta(hours=12), []),
        ],
    )
    got = {r["series_id"]: r["age_seconds"] for r in snap.stale_series(cat, store, AS_OF).collect()}
    assert got == {"S": 43200, "N": None}


def test_forced_refresh_replaces_whole_history(spark):
    stored_at = AS_OF - timedelta(hours=1)
    store = _store(spark, [("A", stored_at, [("2020-01-01", "1"), ("2020-02-01", "2")])])
    fetched = AS_OF - timedelta(minutes=30)
    p = _payloads(spark, [(9, "A", fetched, fetched, 200, _body([{"date": "2020-02-01", "value": "3"}]), None)])
    kept = snap.refresh_store(store, p, AS_OF).collect()[0]
    assert kept["source"] == "kept" and len(kept["records"]) == 2
    forced = snap.refresh_store(store, p, AS_OF, force=True).collect()[0]
    assert forced["source"] == "replaced"
    assert [(r["date"], r["value"]) for r in forced["records"]] == [("2020-02-01", "3")]


def test_failed_fetch_keeps_old_snapshot_and_new_series_appear(spark):
    old = AS_OF - timedelta(days=3)
    store = _store(spark, [("A", old, [("2020-01-01", "1")])])
    t = AS_OF - timedelta(hours=2)
    p = _payloads(
        spark,
        [
            (1, "A", t, t, 503, "<html/>", "503"),
            (2, "B", t, t, 200, _body([{"date": "2020-01-01", "value": "5"}]), None),
            (3, "B", t, AS_OF + timedelta(hours=1), 200, _body([{"date": "2021-01-01", "value": "6"}]), None),
        ],
    )
    got = {r["series_id"]: r for r in snap.refresh_store(store, p, AS_OF).collect()}
    assert got["A"]["source"] == "kept" and got["A"]["fetched_at"].replace(tzinfo=None) == old.replace(tzinfo=None)
    assert got["B"]["source"] == "new" and got["B"]["records"][0]["value"] == "5"


def test_replay_matches_step_by_step_simulation(spark):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    end = start + timedelta(days=4)
    step = timedelta(hours=12)
    ttl = timedelta(hours=30)
    store_rows = [("A", start - timedelta(hours=1), [("2020-01-01", "0")])]
    resp = []
    fid = 0
    for sid, hours in [("A", 5), ("A", 13), ("A", 40), ("A", 41), ("A", 70), ("B", 20), ("B", 90), ("A", -3)]:
        fid += 1
        t = start + timedelta(hours=hours)
        resp.append((fid, sid, t, t, 200, _body([{"date": "2020-01-01", "value": str(fid)}]), None))
    got = {r["series_id"]: r for r in snap.replay_refresh_runs(_store(spark, store_rows), _payloads(spark, resp), start, end, step, ttl).collect()}

    # Direct simulation of the scheduled runs.
    state = {"A": (start - timedelta(hours=1), "0")}
    replaced = set()
    k = 1
    while start + k * step <= end:
        t_k = start + k * step
        t_prev = start + (k - 1) * step
        for sid in ["A", "B"]:
            fa = state.get(sid, (None,))[0]
            stale = fa is None or t_k - fa >= ttl
            window = [r for r in resp if r[1] == sid and t_prev < r[3] <= t_k and (fa is None or r[3] > fa)]
            if stale and window:
                best = max(window, key=lambda r: (r[3], r[0]))
                state[sid] = (best[3], str(best[0]))
                replaced.add(sid)
        k += 1
    for sid, (fa, val) in state.items():
        assert got[sid]["records"][0]["value"] == val
    assert got["A"]["source"] == "replaced" and got["B"]["source"] == "new"


def test_json_snapshot_files_read_as_store(spark, scratch):
    import os

    from macrolens.operators import cleaning, landings

    # Made-up cache files for the test: one good series, one truncated file.
    with open(os.path.join(scratch, "A.json"), "w") as f:
        json.dump([{"date": "2020-01-01", "value": "1"}, {"date": "2020-02-01", "value": "."}, {"date": "2020-03-01", "value": "3"}], f)
    with open(os.path.join(scratch, "B.json"), "w") as f:
        f.write('[{"date": "2020-01-01", "val')
    store = snap.read_json_snapshots(spark, scratch)
    rows = {r["series_id"]: r for r in store.collect()}
    assert set(rows) == {"A", "B"}
    assert [(x["date"], x["value"]) for x in rows["A"]["records"]] == [("2020-01-01", "1"), ("2020-02-01", "."), ("2020-03-01", "3")]
    assert rows["B"]["records"] is None
    obs = cleaning.clean_landings(landings.by_series(snap.scan_snapshots(store)), catalog(spark)).collect()
    assert sorted((r["series_id"], r["value"]) for r in obs) == [("A", 1.0), ("A", 3.0)]


@pytest.mark.parametrize("ttl_hours", [6, 12])
def test_replay_fast_path_matches_fold(spark, ttl_hours):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    end = start + timedelta(days=3)
    store = _store(
        spark,
        [("A", start - timedelta(hours=1), [("2020-01-01", "0")]), ("F", start + timedelta(days=5), [("2020-01-01", "f")])],
    )
    resp = []
    for fid, (sid, hours) in enumerate([("A", 3), ("A", 30), ("A", 31), ("B", 50), ("F", 20), ("A", 2)], start=1):
        t = start + timedelta(hours=hours)
        resp.append((fid, sid, t, t, 200, _body([{"date": "2020-01-01", "value": str(fid)}]), None))
    p = _payloads(spark, resp)
    args = (store, p, start, end, timedelta(hours=12), timedelta(hours=ttl_hours))
    fast = sorted(snap.replay_refresh_runs(*args).collect())
    fold = sorted(snap.replay_refresh_runs(*args, force_fold=True).collect())
    assert fast == fold
    assert {r["series_id"]: r["source"] for r in fast} == {"A": "replaced", "B": "new", "F": "kept"}
