"""Per-series readings: latest value, coverage, recent window, trend.

The trend is a least-squares line through the newest ``n`` non-missing
values against x = 0..n-1.  The ``n`` points are gathered as a date-ordered
array (bounded by ``n``, never by the series length), and the fit runs as
built-in higher-order functions over that array, so a sum is always taken in
the same order and the whole fit stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macrolens.functions.formatting import month_label
from macrolens.functions.numeric import compensated_mean, round_even, slope_p_value
from macrolens.operators.cleaning import CLEAN_OBSERVATIONS_CTE
from macrolens.operators.lookback import DEFAULT_YEARS, lookback_from_latest

# Points in the trend fit, the significance level and the minimum fit.
TREND_POINTS = 6
TREND_MIN_POINTS = 3
TREND_ALPHA = 0.10
TREND_MIN_R_SQUARED = 0.3

FIT_COLUMNS = ["n_points", "slope", "r_squared", "p_value", "pct_change"]
TREND_COLUMNS = ["direction", "slope", "r_squared", "pct_change"]


def _newest_first(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.desc("date"))


def non_missing(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("value").isNotNull())


def last_n(obs: DataFrame, n: int = TREND_POINTS) -> DataFrame:
    """The newest ``n`` non-NULL observations per series; rank 1 is the newest."""
    ranked = non_missing(obs).withColumn("rank", F.row_number().over(_newest_first(["series_id"])))
    return ranked.filter(F.col("rank") <= n).select("series_id", "date", "value", "rank")


def latest_value(obs: DataFrame) -> DataFrame:
    """The newest non-NULL value of each series and its date."""
    return non_missing(obs).groupBy("series_id").agg(
        F.max_by("value", "date").alias("latest_value"),
        F.max("date").alias("latest_date"),
    )


def series_coverage(obs: DataFrame) -> DataFrame:
    """Rows, non-NULL values, first and last date per series."""
    return obs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def fit_array(ys: Column) -> Column:
    """Least-squares fit of a date-ordered array of values against 0..n-1.

    Returns ``struct(n_points, slope, r_squared, p_value, pct_change)``.  Under
    3 points every measure is NULL; a constant array has slope 0, R² 0, p 1
    and change 0; the percent change is NULL when the first value is 0.
    """
    n = F.size(ys)
    nd = n.cast("double")
    x_mean = (nd - F.lit(1.0)) / F.lit(2.0)
    y_mean = F.aggregate(ys, F.lit(0.0), lambda acc, y: acc + y) / nd
    sxx = nd * (nd * nd - F.lit(1.0)) / F.lit(12.0)
    sxy = F.aggregate(
        F.transform(ys, lambda y, i: (i.cast("double") - x_mean) * (y - y_mean)),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )
    syy = F.aggregate(ys, F.lit(0.0), lambda acc, y: acc + (y - y_mean) * (y - y_mean))
    constant = F.array_min(ys) == F.array_max(ys)
    first = F.element_at(ys, 1)
    last = F.element_at(ys, -1)
    enough = n >= TREND_MIN_POINTS
    slope = F.when(constant, F.lit(0.0)).otherwise(sxy / sxx)
    r2 = F.when(constant, F.lit(0.0)).otherwise(F.least(sxy * sxy / (sxx * syy), F.lit(1.0)))
    p = F.when(constant, F.lit(1.0)).otherwise(slope_p_value(n, r2))
    pct = F.when(constant, F.lit(0.0)).when(first != 0, (last - first) / F.abs(first) * F.lit(100.0))
    return F.struct(
        n.alias("n_points"),
        F.when(enough, slope).alias("slope"),
        F.when(enough, r2).alias("r_squared"),
        F.when(enough, p).alias("p_value"),
        F.when(enough, pct).alias("pct_change"),
    )


def trend_fit(obs: DataFrame, n: int = TREND_POINTS) -> DataFrame:
    """Unrounded fit over each series' newest ``n`` non-NULL values.

    Every series of ``obs`` gets a row, including series whose values are all
    NULL (``n_points`` 0).
    """
    # One pass: non-NULL values rank first (newest first), so a series whose
    # values are all NULL still reaches the aggregate, with no points.
    order = Window.partitionBy("series_id").orderBy(F.col("value").isNull(), F.desc("date"))
    ranked = obs.select("series_id", "date", "value").withColumn("_rn", F.row_number().over(order))
    keep = F.col("value").isNotNull() & (F.col("_rn") <= n)
    points = ranked.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.when(keep, F.struct("date", "value")))).alias("_pts")
    )
    fitted = points.select("series_id", fit_array(F.col("_pts.value")).alias("_fit"))
    return fitted.select("series_id", *[F.col(f"_fit.{c}").alias(c) for c in FIT_COLUMNS])


def direction_expr(n_points: Column, slope: Column, r2: Column, p: Column) -> Column:
    """'flat' unless significant (p <= alpha) and well fitting (R² >= min)."""
    return (
        F.when(n_points < TREND_MIN_POINTS, F.lit("flat"))
        .when((p > TREND_ALPHA) | (r2 < TREND_MIN_R_SQUARED), F.lit("flat"))
        .when(slope > 0, F.lit("up"))
        .otherwise(F.lit("down"))
    )


def classify(fit: DataFrame, prefix: str = "") -> DataFrame:
    """Direction plus display-rounded slope, R² and change from a fit table."""
    short = F.col("n_points") < TREND_MIN_POINTS
    zero = F.lit(0.0)
    return fit.select(
        "series_id",
        *[c for c in fit.columns if c not in ["series_id", *FIT_COLUMNS]],
        direction_expr(F.col("n_points"), F.col("slope"), F.col("r_squared"), F.col("p_value")).alias(f"{prefix}direction"),
        F.when(short, zero).otherwise(round_even("slope", 4)).alias(f"{prefix}slope"),
        F.when(short, zero).otherwise(round_even("r_squared", 3)).alias(f"{prefix}r_squared"),
        F.when(short, zero).otherwise(round_even("pct_change", 2)).alias(f"{prefix}pct_change"),
    )


def detect_trend(obs: DataFrame, n: int = TREND_POINTS) -> DataFrame:
    """'up', 'down' or 'flat' per series, with rounded fit measures."""
    return classify(trend_fit(obs, n))


def round_metrics(fit: DataFrame) -> DataFrame:
    """Display precision for a fit table: 4, 3, 2 and 4 places."""
    return fit.select(
        "series_id",
        round_even("slope", 4).alias("slope"),
        round_even("r_squared", 3).alias("r_squared"),
        round_even("pct_change", 2).alias("pct_change"),
        round_even("p_value", 4).alias("p_value"),
    )


def rolling_trend_history(obs: DataFrame, n: int = TREND_POINTS) -> DataFrame:
    """The trend as it stood at each non-NULL observation, over values known then.

    Each row carries its value and the ``n - 1`` non-NULL ones before it as columns, and
    every sum is a column of its own, so it is computed once for a row.  Sums run from
    the oldest value on, as in ``fit_array``.
    """
    by_date = Window.partitionBy("series_id").orderBy("date")
    ages = range(n - 1, -1, -1)
    known = non_missing(obs).select(
        "series_id",
        "date",
        F.least(F.row_number().over(by_date), F.lit(n)).alias("n_points"),
        *[F.lag("value", age).over(by_date).alias(f"_y{age}") for age in ages],
    )
    ys = {age: F.col(f"_y{age}") for age in ages}
    points = F.col("n_points").cast("double")

    def total(term) -> Column:
        return sum((F.coalesce(term(age, y), F.lit(0.0)) for age, y in ys.items()), F.lit(0.0))

    def from_middle(age: int) -> Column:
        return (F.col("n_points") - 1 - age).cast("double") - (points - 1.0) / 2.0

    apart = [(y - F.col("_mean")).alias(f"_d{age}") for age, y in ys.items()]
    sums = known.withColumn("_mean", total(lambda age, y: y) / points).select("*", *apart).select(
        "series_id",
        "date",
        "n_points",
        (points * (points * points - 1.0) / 12.0).alias("_sxx"),
        total(lambda age, y: from_middle(age) * F.col(f"_d{age}")).alias("_sxy"),
        total(lambda age, y: F.col(f"_d{age}") * F.col(f"_d{age}")).alias("_syy"),
        (F.least(*ys.values(), ys[0]) == F.greatest(*ys.values(), ys[0])).alias("_constant"),
        F.coalesce(*ys.values()).alias("_first"),
        ys[0].alias("_last"),
    )
    sxx, sxy, syy, first, last = (F.col(c) for c in ["_sxx", "_sxy", "_syy", "_first", "_last"])
    enough = F.col("n_points") >= TREND_MIN_POINTS

    def unless_constant(measure: Column) -> Column:
        return F.when(enough, F.when(F.col("_constant"), F.lit(0.0)).otherwise(measure))

    fitted = sums.select(
        "series_id",
        "date",
        "n_points",
        "_constant",
        unless_constant(sxy / sxx).alias("slope"),
        unless_constant(F.least(sxy * sxy / (sxx * syy), F.lit(1.0))).alias("r_squared"),
        unless_constant(F.when(first != 0, (last - first) / F.abs(first) * 100.0)).alias("pct_change"),
    )
    p = F.when(F.col("_constant"), F.lit(1.0)).otherwise(slope_p_value(F.col("n_points"), F.col("r_squared")))
    flat = fitted.withColumn("p_value", F.when(enough, p)).drop("_constant")
    return classify(flat).select("series_id", "date", *TREND_COLUMNS)


def recent_window(obs: DataFrame, years: int | Column = DEFAULT_YEARS, keys: list[str] | None = None) -> DataFrame:
    """``lookback_from_latest`` with NULL values dropped, ranked newest first."""
    keys = keys or ["series_id"]
    win = non_missing(lookback_from_latest(obs, years, keys))
    return win.withColumn("_rn", F.row_number().over(_newest_first(keys)))


def window_readings(obs: DataFrame, years: int | Column = DEFAULT_YEARS, keys: list[str] | None = None) -> DataFrame:
    """Current, previous readings and range of the recent window, per series."""
    keys = keys or ["series_id"]
    win = recent_window(obs, years, keys)

    def nth(k: int) -> Column:
        return F.max(F.when(F.col("_rn") == k, F.col("value")))

    agg = win.groupBy(*keys).agg(
        nth(1).alias("current"),
        F.max(F.when(F.col("_rn") == 1, F.col("date"))).alias("_current_date"),
        nth(2).alias("prev_month"),
        nth(13).alias("prev_year"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.collect_list("value").alias("_values"),
    ).withColumn("_mean", compensated_mean(F.col("_values")))
    return agg.select(
        *keys,
        "current",
        "_current_date",
        "prev_month",
        "prev_year",
        round_even(F.col("current") - F.col("prev_month"), 3).alias("mom_change"),
        round_even(F.col("current") - F.col("prev_year"), 3).alias("yoy_change"),
        "n_values",
        round_even("_min", 3).alias("period_min"),
        round_even("_max", 3).alias("period_max"),
        round_even("_mean", 3).alias("period_mean"),
    )


def period_stats(obs: DataFrame, years: int = DEFAULT_YEARS) -> DataFrame:
    """Count, min, max and mean over each series' recent window, to 3 places."""
    return window_readings(obs, years).select("series_id", "n_values", "period_min", "period_max", "period_mean")


def period_changes(obs: DataFrame, years: int = DEFAULT_YEARS) -> DataFrame:
    """Current, 2nd and 13th newest values of the window and changes from them."""
    return window_readings(obs, years).select(
        "series_id", "current", "prev_month", "prev_year", "mom_change", "yoy_change"
    )


SUMMARY_COLUMNS = [
    "series_id",
    "current",
    "current_label",
    "prev_month",
    "prev_year",
    "mom_change",
    "yoy_change",
    "period_min",
    "period_max",
    "period_mean",
    "trend_direction",
    "trend_slope",
    "trend_r_squared",
    "trend_pct_change",
]


def summary_by(
    obs: DataFrame,
    years: int | Column = DEFAULT_YEARS,
    keys: list[str] | None = None,
    trend_points: int = TREND_POINTS,
) -> DataFrame:
    """Summary rows per ``keys`` in one window pass and one aggregate.

    The recent window is always the newest part of a series, so a value's rank
    among all non-NULL values (newest first) is also its rank inside the
    window.  One ranking therefore serves both the window readings and the
    full-history trend, and the cleaned input is read once.
    """
    keys = keys or ["series_id"]
    months = (years if isinstance(years, Column) else F.lit(years)) * F.lit(-12)
    last = F.max("date").over(Window.partitionBy(*keys))
    ranked = (
        obs.withColumn("_cutoff", F.add_months(last, months))
        .filter(F.col("value").isNotNull())
        .withColumn("_rn", F.row_number().over(_newest_first(keys)))
        .withColumn("_in", F.col("date") >= F.col("_cutoff"))
    )
    inside = F.col("_in")

    def nth(k: int, c: str = "value") -> Column:
        return F.max(F.when((F.col("_rn") == k) & inside, F.col(c)))

    agg = ranked.groupBy(*keys).agg(
        nth(1).alias("current"),
        nth(1, "date").alias("_current_date"),
        nth(2).alias("prev_month"),
        nth(13).alias("prev_year"),
        F.count(F.when(inside, 1)).alias("n_values"),
        F.min(F.when(inside, F.col("value"))).alias("_min"),
        F.max(F.when(inside, F.col("value"))).alias("_max"),
        F.collect_list(F.when(inside, F.col("value"))).alias("_values"),
        F.sort_array(F.collect_list(F.when(F.col("_rn") <= trend_points, F.struct("date", "value")))).alias("_pts"),
    ).filter(F.col("n_values") > 0)
    fitted = agg.withColumn("_fit", fit_array(F.col("_pts.value")))
    fit_cols = [F.col(f"_fit.{c}").alias(c) for c in FIT_COLUMNS]
    flat = fitted.select(
        *keys,
        "current",
        month_label("_current_date").alias("current_label"),
        "prev_month",
        "prev_year",
        round_even(F.col("current") - F.col("prev_month"), 3).alias("mom_change"),
        round_even(F.col("current") - F.col("prev_year"), 3).alias("yoy_change"),
        round_even("_min", 3).alias("period_min"),
        round_even("_max", 3).alias("period_max"),
        round_even(compensated_mean(F.col("_values")), 3).alias("period_mean"),
        *fit_cols,
    )
    classified = classify(flat, prefix="trend_")
    return classified.select(*keys, *SUMMARY_COLUMNS[1:])


def summary_stats(obs: DataFrame, years: int = DEFAULT_YEARS, trend_points: int = TREND_POINTS) -> DataFrame:
    """The readings card numbers: window readings plus the full-history trend."""
    return summary_by(obs, years, None, trend_points)


# ----------------------------------------------------------------------------
# DuckDB statements of the same results (defaults: n = 6, years = 5).
# ----------------------------------------------------------------------------


SERIES_COVERAGE_SQL = CLEAN_OBSERVATIONS_CTE + """
SELECT series_id, count(*) AS n_rows, count(value) AS n_values, min(date) AS first_date, max(date) AS last_date
FROM clean GROUP BY series_id"""

LATEST_VALUE_SQL = CLEAN_OBSERVATIONS_CTE + """
SELECT series_id, arg_max(value, date) AS latest_value, max(date) AS latest_date
FROM clean WHERE value IS NOT NULL GROUP BY series_id"""

LAST_N_SQL = CLEAN_OBSERVATIONS_CTE + """
, ranked AS (
  SELECT series_id, date, value, CAST(row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS INTEGER) AS rank
  FROM clean WHERE value IS NOT NULL
)
SELECT series_id, date, value, rank FROM ranked WHERE rank <= 6"""

# Recent window: dates on or after (last date - 5 years), NULL values dropped, newest first.
RECENT_WINDOW_CTE = CLEAN_OBSERVATIONS_CTE + """
, last_dates AS (SELECT series_id, max(date) AS last_date FROM clean GROUP BY series_id)
, recent AS (
  SELECT c.series_id, c.date, c.value,
    row_number() OVER (PARTITION BY c.series_id ORDER BY c.date DESC) AS rn
  FROM clean c JOIN last_dates l USING (series_id)
  WHERE c.date >= CAST(l.last_date - INTERVAL 5 YEAR AS DATE) AND c.value IS NOT NULL
)
, readings AS (
  SELECT series_id,
    max(CASE WHEN rn = 1 THEN value END) AS current,
    max(CASE WHEN rn = 1 THEN date END) AS current_date_,
    max(CASE WHEN rn = 2 THEN value END) AS prev_month,
    max(CASE WHEN rn = 13 THEN value END) AS prev_year,
    count(*) AS n_values, min(value) AS vmin, max(value) AS vmax, list(value ORDER BY date) AS vals
  FROM recent GROUP BY series_id
)"""
RECENT_WINDOW_CTE = RECENT_WINDOW_CTE.replace("\n, readings AS", "\n, readings0 AS") + """
, sums AS (
  SELECT *, list_reduce(list_transform(vals, lambda v: {'s': v, 'c': 0.0}),
    lambda a, b: {'s': a.s + b.s, 'c': a.c + b.c + CASE WHEN abs(a.s) >= abs(b.s)
      THEN (a.s - (a.s + b.s)) + b.s ELSE (b.s - (a.s + b.s)) + a.s END}) AS parts
  FROM readings0
), quotient AS (
  SELECT *, (parts.s + parts.c) / n_values AS q0 FROM sums
), readings AS (
  SELECT *, q0 + (((parts.s - q0 * n_values)
      - (((134217729.0 * q0 - (134217729.0 * q0 - q0)) * n_values - q0 * n_values)
         + (q0 - (134217729.0 * q0 - (134217729.0 * q0 - q0))) * n_values))
      + parts.c) / n_values AS vmean
  FROM quotient
)"""


def _round_sql(expr: str, k: int) -> str:
    return f"(round_even(({expr}) * {10 ** k}.0, 0) / {10 ** k}.0 + 0.0)"


PERIOD_STATS_SQL = RECENT_WINDOW_CTE + f"""
SELECT series_id, n_values, {_round_sql('vmin', 3)} AS period_min, {_round_sql('vmax', 3)} AS period_max,
  {_round_sql('vmean', 3)} AS period_mean
FROM readings"""

PERIOD_CHANGES_SQL = RECENT_WINDOW_CTE + f"""
SELECT series_id, current, prev_month, prev_year,
  {_round_sql('current - prev_month', 3)} AS mom_change, {_round_sql('current - prev_year', 3)} AS yoy_change
FROM readings"""

# Trend over the newest 6 non-NULL values.  For n points the two-sided p of
# the slope has a closed form in r = sqrt(R²) and c = 1 - R² for each n:
# n=3: 1 - 2/pi asin r; n=4: 1 - r; n=5: 1 - 2/pi (asin r + r sqrt c); n=6: 1 - r (1 + c/2).
TREND_FIT_CTE = CLEAN_OBSERVATIONS_CTE + """
, pts AS (
  SELECT series_id, date, value, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rk
  FROM clean WHERE value IS NOT NULL
), last6 AS (
  SELECT series_id, value, count(*) OVER (PARTITION BY series_id) - rk AS x FROM pts WHERE rk <= 6
), fit0 AS (
  SELECT series_id, count(*) AS n, regr_slope(value, x) AS slope0, regr_sxy(value, x) AS sxy,
    regr_sxx(value, x) AS sxx, regr_syy(value, x) AS syy, min(value) AS vmin, max(value) AS vmax,
    arg_min(value, x) AS first_v, arg_max(value, x) AS last_v
  FROM last6 GROUP BY series_id
), fit1 AS (
  SELECT *, vmin = vmax AS const, least(sxy * sxy / nullif(sxx * syy, 0), 1.0) AS r2_0 FROM fit0
), fit2 AS (
  SELECT *, CASE WHEN const THEN 0.0 ELSE r2_0 END AS r2 FROM fit1
), fit AS (
  SELECT ids.series_id, CAST(coalesce(f.n, 0) AS INTEGER) AS n_points,
    CASE WHEN f.n >= 3 THEN CASE WHEN f.const THEN 0.0 ELSE f.slope0 END END AS slope,
    CASE WHEN f.n >= 3 THEN f.r2 END AS r_squared,
    CASE WHEN f.n >= 3 THEN CASE WHEN f.const THEN 1.0 ELSE greatest(least(
      CASE f.n
        WHEN 3 THEN 1 - 2 / pi() * asin(sqrt(f.r2))
        WHEN 4 THEN 1 - sqrt(f.r2)
        WHEN 5 THEN 1 - 2 / pi() * (asin(sqrt(f.r2)) + sqrt(f.r2) * sqrt(1 - f.r2))
        ELSE 1 - sqrt(f.r2) * (1 + (1 - f.r2) / 2) END, 1.0), 0.0) END END AS p_value,
    CASE WHEN f.n >= 3 THEN CASE WHEN f.const THEN 0.0 WHEN f.first_v <> 0
      THEN (f.last_v - f.first_v) / abs(f.first_v) * 100 END END AS pct_change
  FROM (SELECT DISTINCT series_id FROM clean) ids LEFT JOIN fit2 f USING (series_id)
)"""

TREND_FIT_SQL = TREND_FIT_CTE + "\nSELECT series_id, n_points, slope, r_squared, p_value, pct_change FROM fit"

DETECT_TREND_SELECT = f"""
SELECT series_id,
  CASE WHEN n_points < 3 OR p_value > 0.10 OR r_squared < 0.3 THEN 'flat' WHEN slope > 0 THEN 'up' ELSE 'down' END AS direction,
  CASE WHEN n_points < 3 THEN 0.0 ELSE {_round_sql('slope', 4)} END AS slope,
  CASE WHEN n_points < 3 THEN 0.0 ELSE {_round_sql('r_squared', 3)} END AS r_squared,
  CASE WHEN n_points < 3 THEN 0.0 ELSE {_round_sql('pct_change', 2)} END AS pct_change
FROM fit"""

DETECT_TREND_SQL = TREND_FIT_CTE + DETECT_TREND_SELECT

ROUND_METRICS_SQL = TREND_FIT_CTE + f"""
SELECT series_id, {_round_sql('slope', 4)} AS slope, {_round_sql('r_squared', 3)} AS r_squared,
  {_round_sql('pct_change', 2)} AS pct_change, {_round_sql('p_value', 4)} AS p_value
FROM fit"""

SUMMARY_STATS_SQL = (
    TREND_FIT_CTE.replace("WITH ", "WITH ", 1)
    + """
, trend AS ("""
    + DETECT_TREND_SELECT
    + """
)"""
    + RECENT_WINDOW_CTE[len(CLEAN_OBSERVATIONS_CTE):]
    + f"""
SELECT r.series_id, r.current, strftime(r.current_date_, '%b %Y') AS current_label, r.prev_month, r.prev_year,
  {_round_sql('r.current - r.prev_month', 3)} AS mom_change, {_round_sql('r.current - r.prev_year', 3)} AS yoy_change,
  {_round_sql('r.vmin', 3)} AS period_min, {_round_sql('r.vmax', 3)} AS period_max, {_round_sql('r.vmean', 3)} AS period_mean,
  t.direction AS trend_direction, t.slope AS trend_slope, t.r_squared AS trend_r_squared, t.pct_change AS trend_pct_change
FROM readings r LEFT JOIN trend t USING (series_id)"""
)

DATE_LABELS_SQL = CLEAN_OBSERVATIONS_CTE + """
SELECT series_id, date, strftime(date, '%b %Y') AS month_label, strftime(date, '%Y-%m') AS month_key FROM clean"""

CATEGORY_TREND_COUNTS_SQL = TREND_FIT_CTE + """
, trend AS (""" + DETECT_TREND_SELECT + """
), grouped AS (
  SELECT o.category, s.series_id
  FROM (SELECT DISTINCT series_id FROM clean) s
  JOIN indicators i USING (series_id) JOIN category_order o ON o.category = i.category
), counts AS (
  SELECT g.category, count(*) FILTER (WHERE t.direction = 'up') AS n_up,
    count(*) FILTER (WHERE t.direction = 'down') AS n_down, count(*) FILTER (WHERE t.direction = 'flat') AS n_flat
  FROM grouped g JOIN trend t USING (series_id) GROUP BY g.category
)
SELECT o.category, o.category_rank, coalesce(c.n_up, 0) AS n_up, coalesce(c.n_down, 0) AS n_down,
  coalesce(c.n_flat, 0) AS n_flat
FROM category_order o LEFT JOIN counts c USING (category)"""

# Trend as it stood at each non-NULL observation: a sliding frame of 6 values,
# fitted with the same two-pass sums (left folds) as the Spark job, so exact
# display-rounding ties fall the same way.
ROLLING_TREND_HISTORY_SQL = CLEAN_OBSERVATIONS_CTE + f"""
, nn AS (
  SELECT series_id, date, value, list(value) OVER w AS ys
  FROM clean WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
), m AS (
  SELECT *, len(ys) AS n, list_reduce(ys, lambda a, b: a + b) / len(ys) AS yb, (len(ys) - 1) / 2.0 AS xb FROM nn
), f0 AS (
  SELECT series_id, date, n,
    list_reduce(list_transform(ys, lambda y, i: (i - 1 - xb) * (y - yb)), lambda a, b: a + b) AS sxy,
    n * (n * n - 1) / 12.0 AS sxx,
    list_reduce(list_transform(ys, lambda y: (y - yb) * (y - yb)), lambda a, b: a + b) AS syy,
    list_min(ys) AS vmin, list_max(ys) AS vmax, ys[1] AS first_v, ys[-1] AS last_v
  FROM m
), f0b AS (
  SELECT *, sxy / sxx AS slope0 FROM f0
), f1 AS (
  SELECT *, vmin = vmax AS const, least(sxy * sxy / nullif(sxx * syy, 0), 1.0) AS r2_0 FROM f0b
), f2 AS (
  SELECT *, CASE WHEN const THEN 0.0 ELSE r2_0 END AS r2 FROM f1
), fit AS (
  SELECT series_id, date, CAST(n AS INTEGER) AS n_points,
    CASE WHEN n >= 3 THEN CASE WHEN const THEN 0.0 ELSE slope0 END END AS slope,
    CASE WHEN n >= 3 THEN r2 END AS r_squared,
    CASE WHEN n >= 3 THEN CASE WHEN const THEN 1.0 ELSE greatest(least(
      CASE n
        WHEN 3 THEN 1 - 2 / pi() * asin(sqrt(r2))
        WHEN 4 THEN 1 - sqrt(r2)
        WHEN 5 THEN 1 - 2 / pi() * (asin(sqrt(r2)) + sqrt(r2) * sqrt(1 - r2))
        ELSE 1 - sqrt(r2) * (1 + (1 - r2) / 2) END, 1.0), 0.0) END END AS p_value,
    CASE WHEN n >= 3 THEN CASE WHEN const THEN 0.0 WHEN first_v <> 0 THEN (last_v - first_v) / abs(first_v) * 100 END END AS pct_change
  FROM f2
)
SELECT series_id, date,
  CASE WHEN n_points < 3 OR p_value > 0.10 OR r_squared < 0.3 THEN 'flat' WHEN slope > 0 THEN 'up' ELSE 'down' END AS direction,
  CASE WHEN n_points < 3 THEN 0.0 ELSE {_round_sql('slope', 4)} END AS slope,
  CASE WHEN n_points < 3 THEN 0.0 ELSE {_round_sql('r_squared', 3)} END AS r_squared,
  CASE WHEN n_points < 3 THEN 0.0 ELSE {_round_sql('pct_change', 2)} END AS pct_change
FROM fit"""
