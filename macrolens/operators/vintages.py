"""What was known when: the revision history of every observation.

A series' landings that load are its editions, in order of their fetch time.  An
observation's value holds from the edition that first gives it until the next
edition that says otherwise.  Editions are numbered on a table with one row per
landing.  Runs of equal values are then found per series and date, so a series
that is landed far more often than others is spread over its dates, and no task
sees its whole history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macrolens.operators.cleaning import PARSED_RECORDS_CTE, dated_values
from macrolens.operators.landings import LANDING_KEY
from macrolens.operators.lookback import DEFAULT_AS_OF, as_of_literal
from macrolens.session import materialize


def _by_landing(raw: DataFrame) -> DataFrame:
    return raw.repartition(*LANDING_KEY)


def observation_vintages(raw: DataFrame) -> DataFrame:
    """Each value of each observation with the time it became known and the time it was superseded.

    ``known_until`` is NULL for what the newest loadable landing says.  At any time
    the rows valid then are the clean observations of the newest landing fetched by
    then.  A date that a landing leaves out ends its run, even if it returns later.
    """
    # Read twice, by the numbering of editions and by the search for runs.
    values = materialize(dated_values(_by_landing(raw)))
    by_time = Window.partitionBy("series_id").orderBy("fetched_at")
    editions = values.select(*LANDING_KEY).distinct().withColumns(
        {"edition": F.row_number().over(by_time), "superseded_at": F.lead("fetched_at").over(by_time)}
    )
    by_edition = Window.partitionBy("series_id", "date").orderBy("edition")
    goes_on = (F.lag("edition").over(by_edition) == F.col("edition") - 1) & F.lag("value").over(by_edition).eqNullSafe(F.col("value"))
    runs = (
        values.join(editions, LANDING_KEY)
        .withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("run", F.sum("starts").over(by_edition))
    )
    return runs.groupBy("series_id", "date", "run").agg(
        F.first("value").alias("value"),
        F.min("fetched_at").alias("known_from"),
        F.max_by("superseded_at", "edition").alias("known_until"),
    ).drop("run")


def _month_of(instant: F.Column) -> F.Column:
    """First day of the instant's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int")), "month")


def known_at_panel(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each series' newest reading as it was known at the end of every month up to ``as_of``.

    A month ends when the next one begins, in UTC.  Every landing is first reduced to
    the one reading that it made known; it then covers the months that ended before
    the series' next loadable landing.
    """
    reading = F.max(F.when(F.col("value").isNotNull(), F.struct("date", "value")))
    editions = dated_values(_by_landing(raw)).groupBy(*LANDING_KEY).agg(reading.alias("reading"))
    superseded_at = F.lead("fetched_at").over(Window.partitionBy("series_id").orderBy("fetched_at"))
    first, last = _month_of(F.col("fetched_at")), F.add_months(_month_of(F.least("superseded_at", as_of_literal(as_of))), -1)
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    covered = editions.withColumn("superseded_at", superseded_at).where("reading is not null")
    return covered.select("series_id", F.explode(months).alias("month"), "reading.date", "reading.value")


# ----------------------------------------------------------------------------
# DuckDB statements of the same results (run time 2027-01-01 00:00 UTC).
# ----------------------------------------------------------------------------

OBSERVATION_VINTAGES_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE.strip()
    + """, edition AS (
  SELECT series_id, fetched_at, row_number() OVER w AS k, lead(fetched_at) OVER w AS superseded_at
  FROM (SELECT series_id, fetched_at FROM parsed GROUP BY ALL HAVING NOT bool_or(bad) AND bool_or(NOT missing))
  WINDOW w AS (PARTITION BY series_id ORDER BY fetched_at)
), ranked AS (
  SELECT series_id, k, fetched_at, superseded_at, d AS date, num AS value,
    row_number() OVER (PARTITION BY series_id, fetched_at, d ORDER BY seq DESC) AS rn
  FROM parsed JOIN edition USING (series_id, fetched_at) WHERE NOT missing
), dated AS (
  SELECT *, lag(k) OVER w IS DISTINCT FROM k - 1 OR lag(value) OVER w IS DISTINCT FROM value AS starts
  FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY series_id, date ORDER BY k)
), runs AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY series_id, date ORDER BY k) AS run FROM dated
), vintages AS (
  SELECT series_id, date, any_value(value) AS value, min(fetched_at) AS known_from,
    CASE WHEN bool_or(superseded_at IS NULL) THEN NULL ELSE max(superseded_at) END AS known_until
  FROM runs GROUP BY series_id, date, run
)"""
    + "\nSELECT series_id, date, value, known_from, known_until FROM vintages"
)

KNOWN_AT_PANEL_SQL = OBSERVATION_VINTAGES_SQL.rsplit("\n", 1)[0] + """
, month AS (
  SELECT CAST(m AS DATE) AS month, CAST(m AS TIMESTAMPTZ) + INTERVAL 1 MONTH AS ends
  FROM generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00', INTERVAL 1 MONTH) AS g(m)
)
SELECT series_id, month, max(date) AS date, arg_max(value, date) AS value
FROM vintages JOIN month ON known_from < ends AND (known_until IS NULL OR known_until >= ends)
WHERE value IS NOT NULL GROUP BY series_id, month"""
