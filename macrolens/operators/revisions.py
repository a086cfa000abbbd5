"""What changed between landings, and where a landing repeats a date.

Revisions compare a series' newest landing with the one before it, each
cleaned alone.  Only the two newest landings of each series are read from
the log (a semi-join on their keys), so a series landed hundreds of times
costs no more than one landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macrolens.functions.parsing import is_missing, with_parsed_date
from macrolens.operators.cleaning import clean_landings, with_parsed
from macrolens.operators.landings import LANDING_KEY, by_series, previous_landing_keys, spread
from macrolens.session import materialize
from macrolens.operators.cleaning import PARSED_RECORDS_CTE as _PARSED


def duplicate_dates(current: DataFrame) -> DataFrame:
    """Dates delivered more than once in a current landing, and the record that wins.

    The winner is the greatest seq whose value is not the placeholder.
    """
    recs = with_parsed_date(current, "date", "_date").filter(F.col("_date").isNotNull())
    present = F.when(~is_missing("value"), F.struct("seq", "value"))
    agg = recs.groupBy("series_id", "_date").agg(
        F.count_distinct("seq").alias("n_records"),
        F.max(present).alias("_kept"),
    )
    return agg.filter(F.col("n_records") > 1).select(
        "series_id",
        F.col("_date").alias("date"),
        "n_records",
        F.col("_kept.seq").alias("kept_seq"),
        F.col("_kept.value").alias("kept_value"),
    )


def cleaned_two_landings(raw: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned current and previous landings of series with both loadable."""
    # Stored, because the log would be read again at each use.
    landed = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    keys = materialize(previous_landing_keys(raw).withColumn("_n", landed).filter("_n = 2").drop("_n"))
    rows = by_series(raw.join(keys.select(*LANDING_KEY), LANDING_KEY, "left_semi"), raw.count())
    # A series is dropped when either landing holds a malformed record; the flag
    # is a window over the series, so the rows are read once, in one partitioning.
    series_bad = F.max("bad").over(Window.partitionBy("series_id"))
    loadable = with_parsed(rows).withColumn("_series_bad", series_bad).filter(~F.col("_series_bad")).select(*rows.columns)
    cleaned = clean_landings(loadable, catalog, keep_landing=True)
    # Joined by series, which keeps the partitioning.
    newest = keys.filter("landing_rank = 1").select("series_id", F.col("fetched_at").alias("_newest"))
    ranked = materialize(cleaned.join(newest, "series_id"))
    cur = ranked.filter("fetched_at = _newest").select("series_id", "date", F.col("value").alias("new_value"))
    prev = ranked.filter("fetched_at <> _newest").select("series_id", "date", F.col("value").alias("old_value"))
    return cur, prev


def landing_revisions(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dates in both landings whose value changed (NULL compared as a value)."""
    cur, prev = cleaned_two_landings(raw, catalog)
    both = spread(prev, prev.count(), "series_id", "date").join(cur, ["series_id", "date"])
    return both.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "series_id", "date", "old_value", "new_value"
    )


def withdrawn_dates(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dates the previous landing carried and the current one no longer does."""
    cur, prev = cleaned_two_landings(raw, catalog)
    before = spread(prev, prev.count(), "series_id", "date")
    return before.join(cur.select("series_id", "date"), ["series_id", "date"], "left_anti").select(
        "series_id", "date", "old_value"
    )


# ----------------------------------------------------------------------------
# DuckDB statements of the same results.
# ----------------------------------------------------------------------------


DUPLICATE_DATES_SQL = "WITH " + _PARSED.strip() + """
SELECT series_id, d AS date, count(DISTINCT seq) AS n_records,
  max(CASE WHEN NOT missing THEN seq END) AS kept_seq,
  max(CASE WHEN NOT missing THEN struct_pack(s := seq, v := value) END).v AS kept_value
FROM current_parsed WHERE d IS NOT NULL GROUP BY series_id, d HAVING count(DISTINCT seq) > 1"""

TWO_LANDINGS_CTE = "WITH " + _PARSED.strip() + """
, ranked_landings AS (
  SELECT series_id, fetched_at, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC) AS landing_rank
  FROM (SELECT DISTINCT series_id, fetched_at FROM raw_observations)
), two AS (
  SELECT * FROM ranked_landings WHERE landing_rank <= 2
  AND series_id IN (SELECT series_id FROM ranked_landings WHERE landing_rank = 2)
), two_parsed AS (
  SELECT p.*, t.landing_rank FROM parsed p JOIN two t USING (series_id, fetched_at)
), good AS (
  SELECT series_id FROM two_parsed GROUP BY series_id HAVING NOT bool_or(bad)
), last_rec AS (
  SELECT t.series_id, t.landing_rank, t.d AS date, t.num AS value,
    row_number() OVER (PARTITION BY t.series_id, t.landing_rank, t.d ORDER BY t.seq DESC) AS rn
  FROM two_parsed t JOIN good USING (series_id) WHERE NOT t.missing
), cur AS (SELECT series_id, date, value AS new_value FROM last_rec WHERE rn = 1 AND landing_rank = 1)
, prev AS (SELECT series_id, date, value AS old_value FROM last_rec WHERE rn = 1 AND landing_rank = 2)"""

LANDING_REVISIONS_SQL = TWO_LANDINGS_CTE + """
SELECT series_id, date, old_value, new_value FROM prev JOIN cur USING (series_id, date)
WHERE old_value IS DISTINCT FROM new_value"""

WITHDRAWN_DATES_SQL = TWO_LANDINGS_CTE + """
SELECT p.series_id, p.date, p.old_value FROM prev p ANTI JOIN cur c USING (series_id, date)"""
