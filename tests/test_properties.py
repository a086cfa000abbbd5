"""Properties over generated landed logs (all values are generated for the tests)."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import T0, catalog, landing, raw
from macrolens.operators import cleaning, landings, summary
from macrolens.plans import reports

values = st.one_of(
    st.floats(min_value=-1e4, max_value=1e4, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.sampled_from([".", "NaN", None]),
)


@st.composite
def series_records(draw, max_len=30):
    n = draw(st.integers(min_value=1, max_value=max_len))
    start = date(2018, 1, 1)
    step = draw(st.sampled_from([1, 7, 31, 92]))
    recs = [((start + timedelta(days=step * i)).isoformat(), draw(values)) for i in range(n)]
    # some dates delivered twice, the later record winning
    dups = draw(st.lists(st.integers(min_value=0, max_value=n - 1), max_size=3))
    return recs + [(recs[i][0], draw(values)) for i in dups]


def _summary(spark, rows):
    obs = cleaning.clean_landings(landings.newest_landing_rows(raw(spark, rows)), catalog(spark))
    return {r["series_id"]: tuple(r) for r in summary.summary_stats(obs).collect()}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(a=series_records(), b=series_records())
def test_other_series_never_change_a_series(spark, a, b):
    alone = _summary(spark, landing("A", a))
    together = _summary(spark, landing("A", a) + landing("B", b))
    assert alone.get("A") == together.get("A")


@SETTINGS
@given(a=series_records(), seed=st.integers(min_value=0, max_value=10_000), parts=st.integers(min_value=1, max_value=6))
def test_row_order_and_partitioning_do_not_matter(spark, a, seed, parts):
    import random

    rows = landing("A", a) + landing("A", a[:3], T0 - timedelta(days=1))
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    base = cleaning.clean_landings(landings.newest_landing_rows(raw(spark, rows)), catalog(spark))
    moved = cleaning.clean_landings(landings.newest_landing_rows(raw(spark, shuffled).repartition(parts)), catalog(spark))
    assert sorted(base.collect()) == sorted(moved.collect())


@SETTINGS
@given(st.lists(series_records(max_len=40), min_size=2, max_size=5))
def test_correlation_symmetric_and_bounded(spark, many):
    rows = []
    for i, recs in enumerate(many):
        rows += landing(f"S{i}", recs)
    obs = cleaning.clean_landings(landings.newest_landing_rows(raw(spark, rows)), catalog(spark))
    r = {(x["series_a"], x["series_b"]): x["r"] for x in reports.correlation_for(obs).collect()}
    for (a, b), v in r.items():
        assert r[(b, a)] == v
        assert v is None or -1.0 <= v <= 1.0
        if a == b:
            assert v in (None, 1.0)
