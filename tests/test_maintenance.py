"""Incremental runs, streaming and resumable refresh."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone
from itertools import groupby

import pytest

from builders import T0, catalog, landing, raw
from macrolens.operators import cleaning, landings
from macrolens.plans.refresh import RefreshInterrupted, input_state, resumable_refresh
from macrolens.sources import snapshots as snap
from macrolens.streaming.observations import RAW_SCHEMA, maintain_observations, merge_batch


def _expected(spark, rows, cat):
    return sorted(cleaning.clean_landings(landings.newest_landing_rows(raw(spark, rows)), cat).collect())


def _log(spark):
    t1, t2, t3 = T0, T0 + timedelta(days=1), T0 + timedelta(days=2)
    return (
        landing("A", [("2020-01-01", "1"), ("2020-02-01", "2")], t1)
        + landing("B", [("2020-01-01", "5")], t1)
        + landing("A", [("2020-02-01", "3")], t3)
        + landing("A", [("2020-01-01", "9"), ("2020-03-01", "9")], t2)
        + landing("B", [("2020-01-01", "6"), ("bad", "1")], t3)
        + landing("C", [("2020-05-01", "7"), ("2020-06-01", ".")], t2)
    )


def _deliver(spark, rows, folder):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, root, **options):
    return maintain_observations(spark, folder, catalog(spark), root, **options)


@pytest.mark.parametrize("grouping", [[6], [3, 3], [1, 1, 2, 2]])
def test_runs_over_any_grouping_equal_a_full_load(spark, scratch, grouping):
    rows = _log(spark)
    arrivals = [list(x) for _, x in groupby(rows, lambda r: r[:2])]
    for size in grouping:
        delivery, arrivals = arrivals[:size], arrivals[size:]
        _deliver(spark, [r for landing in delivery for r in landing], f"{scratch}/landed")
        tables = _run(spark, f"{scratch}/landed", f"{scratch}/state")
    assert not arrivals
    assert sorted(tables.current("observations").collect()) == _expected(spark, rows, catalog(spark))
    status = sorted(cleaning.load_status(landings.newest_landing_rows(raw(spark, rows))).collect())
    assert sorted(tables.status().drop("since", "batch").collect()) == status
    # A run without new files writes nothing.
    before = tables.read("load_status").count()
    assert _run(spark, f"{scratch}/landed", f"{scratch}/state").read("load_status").count() == before


def test_only_newer_landings_rewrite_a_series(spark, scratch):
    new = landing("A", [("2020-01-01", "2")], T0 + timedelta(days=1)) + landing("B", [("2020-01-01", "5")])
    late = landing("A", [("2020-01-01", "1"), ("2020-02-01", "1")], T0) + landing("B", [("2020-01-01", "6")], T0 + timedelta(days=2))
    for rows in (new, late):
        _deliver(spark, rows, f"{scratch}/landed")
        tables = _run(spark, f"{scratch}/landed", f"{scratch}/state")
    assert sorted((r.series_id, r.value) for r in tables.current("observations").collect()) == [("A", 2.0), ("B", 6.0)]
    assert sorted((r.series_id, r.batch) for r in tables.read("load_status").collect()) == [("A", 0), ("B", 0), ("B", 1)]


def test_landings_may_arrive_over_several_batches(spark, scratch):
    rows = _log(spark)
    for i in range(0, len(rows), 2):  # rows in stored order, two in a file
        _deliver(spark, rows[i : i + 2], f"{scratch}/landed/part{i:03d}")
    tables = _run(spark, f"{scratch}/landed/*", f"{scratch}/state", files_per_batch=1)
    expected = _expected(spark, rows, catalog(spark))
    assert sorted(tables.current("observations").collect()) == expected
    # A batch that is repeated after a failure leaves the same rows.
    last = tables.read("load_status").agg({"batch": "max"}).first()[0]
    newest = sorted(os.listdir(f"{scratch}/landed"))[-1]
    merge_batch(spark.read.schema(RAW_SCHEMA).parquet(f"{scratch}/landed/{newest}"), last, catalog(spark), tables)
    assert sorted(tables.current("observations").collect()) == expected


# Made-up service responses for the tests.
def _body(value):
    return json.dumps({"observations": [{"date": "2020-01-01", "value": value}]})


def _inputs(spark):
    as_of = datetime(2026, 6, 1, tzinfo=timezone.utc)
    store_rows = [(f"S{i}", as_of - timedelta(days=2), [("2020-01-01", "old")]) for i in range(12)]
    store = spark.createDataFrame(store_rows, "series_id string, fetched_at timestamp, records array<struct<date:string,value:string>>")
    t = as_of - timedelta(hours=1)
    pay = [(i, f"S{i}", t, t, 200, _body(f"new{i}"), None) for i in range(0, 12, 2)]
    pay += [(100, "N", t, t, 200, _body("fresh"), None)]
    payloads = spark.createDataFrame(
        pay, "fetch_id long, series_id string, requested_at timestamp, fetched_at timestamp, http_status int, body string, error string"
    )
    return as_of, store, payloads


def test_input_state_follows_the_files(spark, scratch):
    path = os.path.join(scratch, "table")
    spark.range(5).write.parquet(path)
    before = input_state(spark.read.parquet(path))
    assert input_state(spark.read.parquet(path)) == before
    spark.range(1).write.mode("append").parquet(path)
    assert input_state(spark.read.parquet(path)) != before


def test_resume_after_interruption_equals_one_run(spark, scratch):
    as_of, store, payloads = _inputs(spark)
    expected = sorted(snap.refresh_store(store, payloads, as_of).collect())
    run_dir = os.path.join(scratch, "refresh")
    with pytest.raises(RefreshInterrupted):
        resumable_refresh(spark, store, payloads, run_dir, as_of, n_chunks=4, stop_after=1)
    with pytest.raises(RefreshInterrupted):
        resumable_refresh(spark, store, payloads, run_dir, as_of, n_chunks=4, stop_after=1)
    done = resumable_refresh(spark, store, payloads, run_dir, as_of, n_chunks=4)
    got = sorted(done.collect())
    assert got == expected
    assert len({r["series_id"] for r in got}) == len(got) == 13
    again = resumable_refresh(spark, store, payloads, run_dir, as_of, n_chunks=4)
    assert sorted(again.collect()) == got
