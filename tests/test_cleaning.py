from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from builders import T0, catalog, landing, raw
from macrolens.functions.parsing import is_missing, with_parsed_fields
from macrolens.operators import cleaning, landings

# Every record in these tests is made up, including the deliberately malformed
# dates and values.


def _clean(spark, rows, cat=None):
    df = raw(spark, rows)
    return cleaning.clean_landings(landings.newest_landing_rows(df), cat if cat is not None else catalog(spark))


def test_placeholder_dropped_before_dedup(spark):
    rows = landing(
        "LVL",
        [
            ("2020-01-01", "1.0"),
            ("2020-02-01", "."),
            ("2020-03-01", "3.0"),
            ("2020-03-01", "3.5"),
            ("2020-04-01", "4.0"),
            ("2020-04-01", "."),
        ],
    )
    got = {r["date"]: r["value"] for r in _clean(spark, rows).collect()}
    assert got == {date(2020, 1, 1): 1.0, date(2020, 3, 1): 3.5, date(2020, 4, 1): 4.0}


def test_nan_keeps_its_row_as_null(spark):
    rows = landing("LVL", [("2020-01-01", "1.0"), ("2020-02-01", "NaN"), ("2020-03-01", "3")])
    got = {r["date"]: r["value"] for r in _clean(spark, rows).collect()}
    assert got == {date(2020, 1, 1): 1.0, date(2020, 2, 1): None, date(2020, 3, 1): 3.0}


@pytest.mark.parametrize(
    "bad",
    [("2020-02-01", "abc"), ("2020-02-01", ""), ("2020-02-30", "."), ("2020-1-5", "1"), (None, "1"), ("2020-02-01", "12.5%")],
)
def test_one_bad_record_rejects_only_its_series(spark, bad):
    rows = landing("BAD", [("2020-01-01", "1.0"), bad]) + landing("GOOD", [("2020-01-01", "2.0")])
    got = {r["series_id"] for r in _clean(spark, rows).collect()}
    assert got == {"GOOD"}


def test_newest_landing_wins_even_when_it_arrives_late(spark):
    older = landing("LVL", [("2020-01-01", "1"), ("2020-02-01", "2")], T0)
    newer = landing("LVL", [("2020-02-01", "20")], T0 + timedelta(days=1))
    # the newer landing is stored first, the older one after it
    rows = newer + older + newer
    got = [(r["date"], r["value"]) for r in _clean(spark, rows).collect()]
    assert got == [(date(2020, 2, 1), 20.0)]


def test_yoy_counts_rows_and_uses_unit(spark):
    records = [(f"{2020 + i // 12}-{i % 12 + 1:02d}-01", str(200 + 2 * i)) for i in range(14)]
    cat = catalog(
        spark,
        [
            ("LVL", "n", "Level", "Thousands", "c", None, False, 1),
            ("RATE", "n", "Rate", "%", "c", None, False, 2),
        ],
    )
    rows = landing("LVL", records) + landing("RATE", records) + landing("UNK", records)
    out = {(r["series_id"], r["date"]): r for r in _clean(spark, rows, cat).collect()}
    d13, d14 = date(2021, 1, 1), date(2021, 2, 1)
    assert out[("LVL", d13)]["yoy_pct"] == pytest.approx(12.0)
    assert out[("LVL", d14)]["yoy_pct"] == pytest.approx(11.881188, rel=1e-6)
    assert out[("RATE", d13)]["yoy_pct"] == pytest.approx(24.0)
    assert out[("UNK", d13)]["series_name"] == "UNK"
    assert out[("LVL", d13)]["series_name"] == "Level"
    assert sum(1 for k, r in out.items() if k[0] == "LVL" and r["yoy_pct"] is None) == 12


def test_zero_base_gives_null_percent_change(spark):
    records = [(f"2020-{m:02d}-01", "0" if m == 1 else "5") for m in range(1, 13)] + [("2021-01-01", "5")]
    out = {r["date"]: r["yoy_pct"] for r in _clean(spark, landing("LVL", records)).collect()}
    assert out[date(2021, 1, 1)] is None


def test_load_status_reasons(spark):
    rows = (
        landing("OK", [("2020-01-01", "1")])
        + landing("DATE", [("2020-13-01", "1"), ("2020-01-01", "x")])
        + landing("VALUE", [("2020-01-01", "1,234.5")])
        + landing("EMPTY", [("2020-01-01", "."), ("2020-02-01", ".")])
    )
    # a repeated delivery of a record counts once
    rows = rows + [rows[0]]
    status = {r["series_id"]: r for r in cleaning.load_status(landings.newest_landing_rows(raw(spark, rows))).collect()}
    assert status["OK"]["ok"] and status["OK"]["reason"] is None and status["OK"]["n_records"] == 1
    assert status["DATE"]["reason"] == "bad_date" and status["DATE"]["n_bad"] == 2
    assert status["VALUE"]["reason"] == "bad_value"
    assert status["EMPTY"]["reason"] == "empty" and not status["EMPTY"]["ok"]


def test_value_parsing_rules(spark):
    cases = {
        "1": (True, 1.0),
        " 2.5 ": (True, 2.5),
        "-.5": (True, -0.5),
        "1.": (True, 1.0),
        "+3e2": (True, 300.0),
        "1e999": (True, None),
        "NaN": (True, None),
        "Infinity": (True, None),
        ".": (True, None),
        None: (True, None),
        "": (False, None),
        "abc": (False, None),
        "1,234.5": (False, None),
        "12.5%": (False, None),
        "1d": (False, None),
        "--": (False, None),
        "\tNaN\t": (True, None),
        "\t1.5\n": (True, 1.5),
    }
    df = spark.createDataFrame([("2020-01-01", k) for k in cases], "date string, value string")
    got = {r["value"]: (not r["bad_value"], r["num"]) for r in with_parsed_fields(df).collect()}
    assert got == cases


def test_date_parsing_rules(spark):
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "2000-02-29": date(2000, 2, 29),
        "1900-02-29": None,
        "0000-01-01": None,
        "1999-04-31": None,
        "1999-12-31": date(1999, 12, 31),
        "2021-02-29": None,
        "+020-01-01": None,
        "2020-01-01 ": None,
        "2020-02-30": None,
        "2020-1-5": None,
        "20200105": None,
        "2024-13-01": None,
        "01/05/2020": None,
        "2020-01-01\n": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k, "1") for k in cases], "date string, value string")
    got = {r["date"]: r["date_value"] for r in with_parsed_fields(df).collect()}
    assert got == cases


def test_missing_is_exact(spark):
    df = spark.createDataFrame([(".",), (" .",), (None,)], "v string")
    assert [r["m"] for r in df.select(is_missing("v").alias("m")).collect()] == [True, False, False]


def test_dedup_is_idempotent(spark):
    rows = landing("A", [("2020-01-01", "1"), ("2020-01-01", "2"), ("2020-01-01", "."), ("bad", "3")])
    once = cleaning.dedup_last(raw(spark, rows))
    twice = cleaning.dedup_last(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert [(r["seq"], r["value"]) for r in once.collect()] == [(1, "2")]


def test_result_ignores_row_order_and_partitioning(spark):
    records = [(f"2020-{m:02d}-01", str(m * 1.5)) for m in range(1, 13)] * 2
    rows = landing("A", records) + landing("B", records[:7])
    a = _clean(spark, rows).collect()
    b = _clean(spark, list(reversed(rows))).collect()
    df = raw(spark, rows).repartition(7)
    c = cleaning.clean_landings(landings.newest_landing_rows(df), catalog(spark)).collect()
    assert sorted(a) == sorted(b) == sorted(c)
