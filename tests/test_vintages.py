"""Revision history: what was known at any time."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from builders import T0, landing, raw
from macrolens.operators import cleaning
from macrolens.operators.vintages import known_at_panel, observation_vintages


@pytest.fixture(scope="module")
def log():
    """Made-up landings in random order: revised, withdrawn, returning and missing values, and malformed records."""
    rnd = random.Random(4)
    rows = []
    for series in ("A", "a", "B"):
        times = [T0 + timedelta(days=20 * k + rnd.random() * 9) for k in range(14)]
        times[3] = datetime(2026, 4, 1, tzinfo=timezone.utc)  # exactly as a month begins
        rnd.shuffle(times)
        for at in times:
            records = [(f"2025-{m:02d}-01", rnd.choice(["1", "2", "2.0", ".", "NaN", None])) for m in range(1, 9) if rnd.random() < 0.8]
            records += [("2025-03-01", rnd.choice(["5", "."]))]
            if rnd.random() < 0.2:
                records += [("2025-02-30", "1")]
            rows += landing(series, records, at)
    rows += landing("EMPTY", [("2025-01-01", ".")]) + landing("NULLS", [("2025-01-01", None)])
    return rows + rows[:7]  # some records are delivered twice


def editions(spark, log):
    """Clean values of every loadable landing, by series and fetch time."""
    found = {}
    for r in cleaning.dated_values(raw(spark, log)).collect():
        found.setdefault(r.series_id, {}).setdefault(r.fetched_at, {})[r.date] = r.value
    return found


def test_history_tells_what_was_known_at_any_time(spark, log):
    rows = observation_vintages(raw(spark, log)).collect()
    known = editions(spark, log)
    assert set(known) == {"A", "a", "B", "NULLS"}
    moments = sorted({t for landings in known.values() for t in landings})
    for t in [m + d for m in moments for d in (timedelta(0), timedelta(microseconds=-1), timedelta(days=3))]:
        expected = {(s, d, v) for s, landings in known.items() if min(landings) <= t for d, v in landings[max(x for x in landings if x <= t)].items()}
        valid = [(r.series_id, r.date, r.value) for r in rows if r.known_from <= t and (r.known_until is None or r.known_until > t)]
        assert len(valid) == len(set(valid)) and set(valid) == expected


def test_runs_are_as_long_as_they_can_be(spark, log):
    rows = sorted(observation_vintages(raw(spark, log)).collect(), key=lambda r: (r.series_id, r.date, r.known_from))
    for one, two in zip(rows, rows[1:]):
        if (one.series_id, one.date) == (two.series_id, two.date) and one.known_until == two.known_from:
            assert one.value != two.value


def test_month_ends_show_what_was_known_then(spark, log):
    utc = timezone.utc
    got = {(r.series_id, r.month): (r.date, r.value) for r in known_at_panel(raw(spark, log), datetime(2026, 11, 1, tzinfo=utc)).collect()}
    naive = {s: {t.astimezone(utc) if t.tzinfo else t.replace(tzinfo=utc): v for t, v in landings.items()} for s, landings in editions(spark, log).items()}
    expected = {}
    for month in range(1, 11):
        end = datetime(2026, month + 1, 1, tzinfo=utc)
        for series, landings in naive.items():
            before = [t for t in landings if t < end]
            values = {d: v for d, v in landings[max(before)].items() if v is not None} if before else {}
            if values:
                expected[series, date(2026, month, 1)] = (max(values), values[max(values)])
    assert got == expected
