"""From raw landed records to tidy observations.

``clean_landings`` is the core: for each landing it rejects the whole landing
when any record is malformed, drops the missing-value placeholder before
deduplication (so a placeholder never hides a real value), keeps the latest
record per date, and derives the year-over-year change with row offsets.

Every step is keyed by series (and landing), so after the one
``repartition("series_id")`` done when landings are chosen, the rejection
window, the per-date aggregate and the lag window need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macrolens.functions.parsing import is_missing, with_parsed_date, with_parsed_fields
from macrolens.operators.landings import LANDING_KEY, RECORD_KEY, distinct_records

OBSERVATION_COLUMNS = ["series_id", "date", "value", "yoy_pct", "series_name"]

# Rows back for the year-over-year change; offsets count rows, not months.
YOY_LAG = 12
# Unit that marks a rate, compared exactly: rates change by difference.
RATE_UNIT = "%"


def with_parsed(records: DataFrame) -> DataFrame:
    """Adds parsed ``date_value``, ``num``, ``missing``, ``bad_date``, ``bad_value``, ``bad``."""
    return with_parsed_fields(records, "date", "value")


def parse_observations(raw: DataFrame) -> DataFrame:
    """Typed date and number per distinct record, with malformed flags."""
    parsed = with_parsed(distinct_records(raw))
    return parsed.select(
        "series_id",
        "fetched_at",
        "seq",
        F.col("date_value").alias("date"),
        "num",
        "missing",
        "bad",
    )


def drop_missing(raw: DataFrame) -> DataFrame:
    """Every record except those whose value is exactly the placeholder."""
    return raw.filter(~is_missing("value"))


def dedup_last(raw: DataFrame) -> DataFrame:
    """One record per (series, landing, date): the greatest seq after placeholders go.

    Records with invalid dates are dropped too.  Implemented as an aggregate
    (``max_by`` over ``seq``), which combines map-side, rather than a window.
    """
    kept = with_parsed_date(distinct_records(raw).filter(~is_missing("value"))).filter(
        F.col("date_value").isNotNull()
    ).drop("date_value")
    return (
        kept.groupBy("series_id", "fetched_at", "date")
        .agg(F.max_by(F.struct("seq", "value"), "seq").alias("rec"))
        .select("series_id", "fetched_at", F.col("rec.seq").alias("seq"), "date", F.col("rec.value").alias("value"))
    )


def landing_verdicts(landings: DataFrame) -> DataFrame:
    """Per landing: record counts, malformed counts and the load verdict."""
    # Repeated deliveries are identical copies, so counting distinct seq
    # replaces a separate dedup pass.
    parsed = with_parsed(landings)
    agg = parsed.groupBy(*LANDING_KEY).agg(
        F.count_distinct("seq").alias("n_records"),
        F.count_distinct(F.when(F.col("bad"), F.col("seq"))).alias("n_bad"),
        F.max(F.col("bad_date").cast("int")).alias("any_bad_date"),
        F.max(F.col("bad_value").cast("int")).alias("any_bad_value"),
        F.max((~F.col("missing")).cast("int")).alias("any_present"),
    )
    ok = (F.col("n_bad") == 0) & (F.col("any_present") == 1)
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("any_bad_date") == 1, F.lit("bad_date"))
        .when(F.col("any_bad_value") == 1, F.lit("bad_value"))
        .otherwise(F.lit("empty"))
    )
    return agg.select(
        "series_id",
        "fetched_at",
        ok.alias("ok"),
        reason.alias("reason"),
        "n_records",
        "n_bad",
    )


def quarantine(landings: DataFrame) -> DataFrame:
    """The malformed records of the given landings, with the reason for each."""
    parsed = with_parsed(distinct_records(landings))
    return parsed.filter("bad").select(
        "series_id",
        "fetched_at",
        "seq",
        "date",
        "value",
        F.when(F.col("bad_date"), F.lit("bad_date")).otherwise(F.lit("bad_value")).alias("reason"),
    )


def year_over_year_expr(value: str, prev: str, unit: str) -> F.Column:
    """Difference for rate series (unit exactly '%'), percent change otherwise."""
    v, p = F.col(value), F.col(prev)
    is_rate = F.coalesce(F.col(unit) == F.lit(RATE_UNIT), F.lit(False))
    pct = F.when(p != 0, (v / p - F.lit(1.0)) * F.lit(100.0))
    return F.when(is_rate, v - p).otherwise(pct)


def dated_values(landings: DataFrame) -> DataFrame:
    """``series_id, fetched_at, date, value`` of every landing that loads.

    A landing with any malformed record gives no rows.  Otherwise placeholders
    are dropped, and the greatest ``seq`` per date wins.
    """
    # Repeated deliveries are identical copies: they change neither the
    # rejection flag nor the greatest seq per date, so no dedup pass is needed.
    parsed = with_parsed(landings)
    # A window over the landing (not a join) keeps the existing partitioning.
    landing_bad = F.max("bad").over(Window.partitionBy(*LANDING_KEY))
    usable = parsed.withColumn("_landing_bad", landing_bad).filter(~F.col("_landing_bad") & ~F.col("missing"))
    return usable.groupBy("series_id", "fetched_at", F.col("date_value").alias("date")).agg(
        F.max_by("num", "seq").alias("value")
    )


def clean_landings(
    landings: DataFrame,
    catalog: DataFrame,
    lag: int = YOY_LAG,
    keep_landing: bool = False,
) -> DataFrame:
    """Tidy observations for each landing of ``landings`` (records already one landing per key).

    A landing with any malformed record gives no rows.  Otherwise placeholders
    are dropped, the greatest ``seq`` per date wins (its value kept even when
    NULL), and ``yoy_pct`` compares with the value ``lag`` rows earlier.
    """
    per_date = dated_values(landings)
    meta = catalog.select(
        "series_id",
        F.col("unit").alias("_unit"),
        F.col("short").alias("_short"),
    )
    w = Window.partitionBy(*LANDING_KEY).orderBy("date")
    out = (
        per_date.join(meta, "series_id", "left")
        .withColumn("_prev", F.lag("value", lag).over(w))
        .withColumn("yoy_pct", year_over_year_expr("value", "_prev", "_unit"))
        .withColumn("series_name", F.coalesce(F.col("_short"), F.col("series_id")))
    )
    cols = OBSERVATION_COLUMNS + (["fetched_at"] if keep_landing else [])
    return out.select(*cols)


def load_status(current: DataFrame) -> DataFrame:
    """Per series, whether its current landing loads, and why not."""
    return landing_verdicts(current).select("series_id", "fetched_at", "ok", "reason", "n_records", "n_bad")


__all__ = [
    "OBSERVATION_COLUMNS",
    "RECORD_KEY",
    "clean_landings",
    "dated_values",
    "dedup_last",
    "drop_missing",
    "landing_verdicts",
    "load_status",
    "parse_observations",
    "quarantine",
    "with_parsed",
    "year_over_year_expr",
]


# ----------------------------------------------------------------------------
# DuckDB statements of the same results, over the tables as views.
# ----------------------------------------------------------------------------

# Decimal-number shape and date shape, as in ``macrolens.functions.parsing``.
_NUMBER_RE = r"\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*"
_DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

PARSED_RECORDS_CTE = f"""
records AS (
  SELECT DISTINCT series_id, fetched_at, seq, date, value FROM raw_observations
), parsed_raw AS (
  SELECT series_id, fetched_at, seq, date, value,
    CASE WHEN regexp_full_match(date, '{_DATE_RE}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
    coalesce(value = '.', false) AS missing,
    CASE WHEN regexp_full_match(value, '{_NUMBER_RE}') THEN try_cast(trim(value) AS DOUBLE) END AS num0,
    (value IS NULL OR value = '.' OR trim(value) IN ('NaN', 'Infinity', '-Infinity')
      OR regexp_full_match(value, '{_NUMBER_RE}')) AS wellformed
  FROM records
), parsed AS (
  SELECT *, CASE WHEN isfinite(num0) THEN num0 END AS num,
    (d IS NULL) AS bad_date, (NOT wellformed) AS bad_value, (d IS NULL OR NOT wellformed) AS bad
  FROM parsed_raw
), current_key AS (
  SELECT series_id, max(fetched_at) AS fetched_at FROM raw_observations GROUP BY series_id
), current_parsed AS (
  SELECT p.* FROM parsed p JOIN current_key k ON p.series_id = k.series_id AND p.fetched_at = k.fetched_at
)"""

CLEAN_OBSERVATIONS_CTE = (
    "WITH "
    + PARSED_RECORDS_CTE.strip()
    + """, loadable AS (
  SELECT series_id FROM current_parsed GROUP BY series_id HAVING NOT bool_or(bad)
), last_record AS (
  SELECT c.series_id, c.d AS date, c.num AS value,
    row_number() OVER (PARTITION BY c.series_id, c.d ORDER BY c.seq DESC) AS rn
  FROM current_parsed c JOIN loadable USING (series_id) WHERE NOT c.missing
), dated AS (
  SELECT series_id, date, value FROM last_record WHERE rn = 1
), clean AS (
  SELECT o.series_id, o.date, o.value,
    CASE WHEN i.unit = '%' THEN o.value - lag(o.value, 12) OVER w
         WHEN lag(o.value, 12) OVER w <> 0 THEN (o.value / lag(o.value, 12) OVER w - 1) * 100 END AS yoy_pct,
    coalesce(i.short, o.series_id) AS series_name
  FROM dated o LEFT JOIN indicators i USING (series_id)
  WINDOW w AS (PARTITION BY o.series_id ORDER BY o.date)
)"""
)

CLEAN_SERIES_SQL = CLEAN_OBSERVATIONS_CTE + "\nSELECT series_id, date, value, yoy_pct, series_name FROM clean"

CURRENT_LANDINGS_SQL = """
WITH current_key AS (
  SELECT series_id, max(fetched_at) AS fetched_at FROM raw_observations GROUP BY series_id
)
SELECT DISTINCT r.series_id, r.fetched_at, r.seq, r.date, r.value
FROM raw_observations r JOIN current_key k ON r.series_id = k.series_id AND r.fetched_at = k.fetched_at
"""

PARSE_OBSERVATIONS_SQL = (
    "WITH " + PARSED_RECORDS_CTE.strip() + "\nSELECT series_id, fetched_at, seq, d AS date, num, missing, bad FROM parsed"
)

DROP_MISSING_SQL = "SELECT series_id, fetched_at, seq, date, value FROM raw_observations WHERE value IS DISTINCT FROM '.'"

DEDUP_LAST_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE.strip()
    + """, ranked AS (
  SELECT series_id, fetched_at, seq, date, value,
    row_number() OVER (PARTITION BY series_id, fetched_at, date ORDER BY seq DESC) AS rn
  FROM parsed WHERE NOT missing AND d IS NOT NULL
)
SELECT series_id, fetched_at, seq, date, value FROM ranked WHERE rn = 1"""
)

LOAD_STATUS_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE.strip()
    + """, verdict AS (
  SELECT series_id, fetched_at, count(DISTINCT seq) AS n_records,
    count(DISTINCT CASE WHEN bad THEN seq END) AS n_bad,
    bool_or(bad_date) AS any_bad_date, bool_or(bad_value) AS any_bad_value, bool_or(NOT missing) AS any_present
  FROM current_parsed GROUP BY series_id, fetched_at
)
SELECT series_id, fetched_at, (n_bad = 0 AND any_present) AS ok,
  CASE WHEN n_bad = 0 AND any_present THEN NULL WHEN any_bad_date THEN 'bad_date'
       WHEN any_bad_value THEN 'bad_value' ELSE 'empty' END AS reason,
  n_records, n_bad
FROM verdict"""
)

QUARANTINE_RECORDS_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE.strip()
    + """
SELECT series_id, fetched_at, seq, date, value, CASE WHEN bad_date THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM current_parsed WHERE bad"""
)


def clean_cte(landing_sql: str) -> str:
    """A WITH clause defining ``clean`` from ``landing_sql``: one landing's records per series.

    ``landing_sql`` selects (series_id, fetched_at, seq, date, value).
    """
    return f"""WITH landing AS (
{landing_sql}
), landing_parsed AS (
  SELECT DISTINCT series_id, fetched_at, seq, date, value,
    CASE WHEN regexp_full_match(date, '{_DATE_RE}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
    coalesce(value = '.', false) AS missing,
    CASE WHEN regexp_full_match(value, '{_NUMBER_RE}') AND isfinite(try_cast(trim(value) AS DOUBLE))
         THEN try_cast(trim(value) AS DOUBLE) END AS num,
    (value IS NULL OR value = '.' OR trim(value) IN ('NaN', 'Infinity', '-Infinity')
      OR regexp_full_match(value, '{_NUMBER_RE}')) AS wellformed
  FROM landing
), landing_flagged AS (
  SELECT *, (d IS NULL OR NOT wellformed) AS bad FROM landing_parsed
), loadable AS (
  SELECT series_id FROM landing_flagged GROUP BY series_id HAVING NOT bool_or(bad)
), last_record AS (
  SELECT c.series_id, c.d AS date, c.num AS value,
    row_number() OVER (PARTITION BY c.series_id, c.d ORDER BY c.seq DESC) AS rn
  FROM landing_flagged c JOIN loadable USING (series_id) WHERE NOT c.missing
), dated AS (
  SELECT series_id, date, value FROM last_record WHERE rn = 1
), clean AS (
  SELECT o.series_id, o.date, o.value,
    CASE WHEN i.unit = '%' THEN o.value - lag(o.value, 12) OVER w
         WHEN lag(o.value, 12) OVER w <> 0 THEN (o.value / lag(o.value, 12) OVER w - 1) * 100 END AS yoy_pct,
    coalesce(i.short, o.series_id) AS series_name
  FROM dated o LEFT JOIN indicators i USING (series_id)
  WINDOW w AS (PARTITION BY o.series_id ORDER BY o.date)
)"""
