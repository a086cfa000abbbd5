"""Tables and batches in which every series was rejected, and parsing at the edges."""

from datetime import datetime

from macrolens.functions.parsing import with_parsed_fields
from macrolens.streaming import observations

OBSERVATIONS = "series_id string, date string, value double"


def test_batch_with_only_rejected_series(spark, scratch):
    state = observations.MaintainedTables(spark, scratch)
    catalog = spark.createDataFrame([("A", "a", "a", "%")], "series_id string, name string, short string, unit string")
    # Deliberately malformed, made-up record.
    bad = spark.createDataFrame([("A", datetime(2026, 1, 1), 0, "2020-13-01", "1")], observations.RAW_SCHEMA)
    good = spark.createDataFrame([("A", datetime(2026, 1, 2), 0, "2020-12-01", "1")], observations.RAW_SCHEMA)
    for _ in range(2):  # the second time as a replay
        observations.merge_batch(bad, 0, catalog, state)
        assert state.current("observations").collect() == [] and state.current("latest").collect() == []
    observations.merge_batch(good, 1, catalog, state)
    assert [r.value for r in state.current("observations").collect()] == [1.0]


def test_white_space_in_records(spark):
    rows = spark.createDataFrame([("2020-01-01\n", "1"), ("2020-01-01", "\tNaN\t"), ("2020-01-01", "\t2.5\n")], "date string, value string")
    found = with_parsed_fields(rows).collect()
    assert [(r.bad_date, r.bad_value, r.num) for r in found] == [(True, False, 1.0), (False, False, None), (False, False, 2.5)]
