"""Short-horizon forecasts with prediction intervals, and how well they would have done.

A series is forecast from its newest ``window`` non-missing values by one of two
methods.  Both leave ``n - 2`` degrees of freedom for the spread ``s``:

``trend``  the least-squares line, carried on:
           yhat(x) = ybar + b (x - xbar),  se(x) = s sqrt(1 + 1/n + (x - xbar)^2 / sxx)
``drift``  the last value plus the mean step, for series that wander:
           yhat(h) = last + b h,           se(h) = s sqrt(h (1 + h / (n - 1)))

``drift`` is the default: on indicator series its error is smaller, and its
intervals hold as many values as they promise, while those of lines are too narrow.
Intervals use Student's t, as the spread is estimated from few values.  Fits run
over bounded arrays as built-in higher-order functions, so they stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macrolens.functions.numeric import t_quantile

FORECAST_WINDOW = 60
FORECAST_HORIZON = 6
FORECAST_LEVEL = 0.8
METHODS = ("trend", "drift")
MIN_VALUES = 3

# A fold of the backtest holds out as many values as a year of months has.
FOLD = 12
BACKTEST_FOLDS = 5
BACKTEST_LEVEL = 0.95


def _total(xs: Column) -> Column:
    return F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)


def with_fit(df: DataFrame, ys: str, method: str) -> DataFrame:
    """Adds ``_n``, ``_slope``, ``_mid`` (mean or last value) and ``_spread`` of the array ``ys``."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    y, n = F.col(ys), F.col("_n")
    df = df.withColumn("_n", F.size(ys).cast("double"))
    if method == "trend":
        centre = (n - 1) / 2
        df = df.withColumn("_mid", _total(y) / n)
        df = df.withColumn("_slope", _total(F.transform(y, lambda v, i: (i - centre) * (v - F.col("_mid")))) * 12 / (n * (n * n - 1)))
        rest = F.transform(y, lambda v, i: v - F.col("_mid") - F.col("_slope") * (i - centre))
    else:
        df = df.withColumns({"_mid": F.element_at(y, -1), "_slope": (F.element_at(y, -1) - F.element_at(y, 1)) / (n - 1)})
        rest = F.transform(F.slice(y, 2, F.size(y)), lambda v, i: v - F.element_at(y, i + 1) - F.col("_slope"))
    return df.withColumn("_spread", F.sqrt(_total(F.transform(rest, lambda r: r * r)) / (n - 2)))


def predicted(step: Column, method: str, window: int, level: float) -> Column:
    """Struct of ``forecast``, ``lower`` and ``upper``, ``step`` places after the fitted values."""
    n, mid, slope, spread = (F.col(c) for c in ("_n", "_mid", "_slope", "_spread"))
    if method == "trend":
        ahead = (n - 1) / 2 + step
        error = F.sqrt(1 + 1 / n + ahead * ahead * 12 / (n * (n * n - 1)))
    else:
        ahead, error = step, F.sqrt(step * (1 + step / (n - 1)))
    forecast, reach = mid + slope * ahead, t_quantile(level, n - 2, window) * spread * error
    return F.struct(forecast.alias("forecast"), (forecast - reach).alias("lower"), (forecast + reach).alias("upper"))


def _newest(obs: DataFrame, count: int) -> DataFrame:
    """Each series' newest ``count`` values with their dates, oldest first, and its greatest size."""
    series = Window.partitionBy("series_id")
    ranked = obs.filter(F.col("value").isNotNull()).withColumns(
        {"_rn": F.row_number().over(series.orderBy(F.desc("date"))), "_size": F.max(F.abs("value")).over(series), "_count": F.count("value").over(series)}
    )
    return ranked.filter(F.col("_rn") <= count).groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("_p"), F.first("_size").alias("_size"), F.first("_count").alias("_count")
    )


def _step_months(gap_days: Column) -> Column:
    return (
        F.when(gap_days.between(25, 35), F.lit(1))
        .when(gap_days.between(80, 100), F.lit(3))
        .when(gap_days.between(170, 195), F.lit(6))
        .when(gap_days.between(350, 380), F.lit(12))
    )


def _future_date(dates: Column, step: Column) -> Column:
    """The date ``step`` places on, by the median gap; series without weekends skip them."""
    last = F.element_at(dates, -1)
    gaps = F.array_sort(F.transform(F.slice(dates, 2, F.size(dates)), lambda d, i: F.datediff(d, F.element_at(dates, i + 1))))
    gap = F.element_at(gaps, (F.size(gaps) / 2).cast("int") + 1)
    working = (gap == 1) & ~F.exists(dates, lambda d: F.weekday(d) > 4)
    return (
        F.when(_step_months(gap).isNotNull(), F.add_months(last, (_step_months(gap) * step).cast("int")))
        .when(working, F.date_add(last, (step + 2 * F.floor((F.weekday(last) + step) / 5)).cast("int")))
        .otherwise(F.date_add(last, (gap * step).cast("int")))
    )


def forecast_series(
    obs: DataFrame,
    horizon: int = FORECAST_HORIZON,
    window: int = FORECAST_WINDOW,
    level: float = FORECAST_LEVEL,
    method: str = "drift",
) -> DataFrame:
    """``horizon`` future values per series, each with an interval that holds it with chance ``level``.

    Series need 3 values.
    """
    recent = _newest(obs, window).filter(F.size("_p") >= MIN_VALUES).withColumn("_y", F.col("_p.value"))
    steps = with_fit(recent, "_y", method).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.withColumn("_f", predicted(F.col("step"), method, window, level)).select(
        "series_id", "step", _future_date(F.col("_p.date"), F.col("step")).alias("date"), "_f.forecast", "_f.lower", "_f.upper", F.col("_n").cast("int").alias("n_points")
    )


def forecast_backtest(
    obs: DataFrame,
    folds: int = BACKTEST_FOLDS,
    window: int = FORECAST_WINDOW,
    level: float = BACKTEST_LEVEL,
    method: str = "drift",
) -> DataFrame:
    """Error and interval coverage on held-out values, beside a seasonal naive forecast.

    Fold ``k`` leaves out a series' newest ``12 k`` values and forecasts the 12 that
    follow from older ones only; it needs 12 of those.  ``naive_mae`` is the error of
    taking the value 12 places before.  A series' newest values come together once, and
    every fold is a slice of them.
    """
    kept = _newest(obs, FOLD * folds + max(window, FOLD)).withColumn("_v", F.col("_p.value"))
    cut = kept.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(folds)))).filter(F.col("_count") - FOLD * F.col("_k") >= FOLD)
    older = F.size("_v") - FOLD * F.col("_k")
    cut = cut.withColumns({
        "_y": F.slice("_v", F.greatest(older - window, F.lit(0)) + 1, F.least(older, F.lit(window))),
        "_actual": F.slice("_v", older + 1, FOLD),
        "_naive": F.slice("_v", older + 1 - FOLD, FOLD),
    })
    points = with_fit(cut, "_y", method).select("*", F.posexplode(F.arrays_zip("_actual", "_naive")).alias("_i", "_a"))
    points = points.withColumn("_f", predicted(F.col("_i") + 1, method, window, level))
    actual, slack = F.col("_a._actual"), F.col("_size") * 1e-9
    inside = (actual > F.col("_f.lower") - slack) & (actual < F.col("_f.upper") + slack) | actual.between(F.col("_f.lower"), F.col("_f.upper"))
    return points.groupBy("series_id").agg(
        F.count_distinct("_k").cast("int").alias("n_folds"),
        F.avg(F.abs(F.col("_f.forecast") - actual)).alias("mae"),
        F.avg(F.abs(F.col("_a._naive") - actual)).alias("naive_mae"),
        F.avg(inside.cast("double")).alias("coverage"),
    )
