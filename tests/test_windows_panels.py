from __future__ import annotations

from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import OBS_SCHEMA, obs, union
from macrolens.operators import  lookback, panel


def test_lookback_as_of_time_of_day(spark):
    df = spark.createDataFrame([("S", date(2020, 3, 1), 1.0, None, "S")], OBS_SCHEMA)
    midnight = datetime(2021, 3, 1, tzinfo=timezone.utc)
    morning = datetime(2021, 3, 1, 9, tzinfo=timezone.utc)
    assert lookback.lookback_as_of(df, midnight, 1).count() == 1
    assert lookback.lookback_as_of(df, morning, 1).count() == 0


def test_leap_day_cutoff():
    assert lookback.first_kept_date(datetime(2024, 2, 29, tzinfo=timezone.utc), 1) == date(2023, 2, 28)


def test_resample_keeps_empty_months(spark):
    rows = [
        ("S", date(2020, 1, 5), 1.0, None, "S"),
        ("S", date(2020, 1, 20), 2.0, None, "S"),
        ("S", date(2020, 1, 25), None, None, "S"),
        ("S", date(2020, 3, 3), 7.0, None, "S"),
    ]
    got = {r["month"]: r["value"] for r in panel.resample_monthly(spark.createDataFrame(rows, OBS_SCHEMA)).collect()}
    assert got == {date(2020, 1, 1): 2.0, date(2020, 2, 1): None, date(2020, 3, 1): 7.0}


def test_align_outer_unions_grids_without_gaps(spark):
    a = obs(spark, "A", date(2020, 1, 1), [1, 2])
    b = obs(spark, "B", date(2020, 6, 1), [5])
    out = panel.align_outer(panel.resample_monthly(union(a, b))).collect()
    months = sorted({r["month"] for r in out})
    assert months == [date(2020, 1, 1), date(2020, 2, 1), date(2020, 6, 1)]
    assert len(out) == 6
    assert {(r["series_id"], r["month"]): r["value"] for r in out}[("B", date(2020, 1, 1))] is None


INTERVALS = [
    ("r2001", date(2001, 3, 1), date(2001, 11, 30)),
    ("r2008", date(2007, 12, 1), date(2009, 6, 30)),
    ("r2020", date(2020, 2, 1), date(2020, 4, 30)),
]


def _ranges(spark, lo, hi):
    return spark.createDataFrame([("S", lo, hi)], "series_id string, lo date, hi date")


def _intervals(spark):
    return spark.createDataFrame(INTERVALS, "label string, start_date date, end_date date")
