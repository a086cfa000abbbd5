"""Column expressions that parse the collector's record strings.

Dates are delivered as ``yyyy-MM-dd`` text and values as decimal text, with
the service's placeholder ``"."`` for a missing value.  These expressions run
inside whole-stage codegen; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The service's missing-value placeholder, compared exactly.
MISSING_PLACEHOLDER = "."

# Exact shape of a delivered date: four digits, dash, two digits, dash, two digits.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent; surrounding white space is ignored.
NUMBER_SHAPE = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Non-numeric words the cast accepts as special values.
SPECIAL_WORDS = ["NaN", "Infinity", "-Infinity"]
# Largest finite double; anything beyond it (or NaN) is not a finite number.
MAX_FINITE = 1.7976931348623157e308


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_in_month(y: Column, m: Column) -> Column:
    """Length of month ``m`` of year ``y`` in the proleptic Gregorian calendar."""
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def is_missing(c: str | Column) -> Column:
    """True when the value is exactly the placeholder (white space counts)."""
    return F.coalesce(_col(c) == F.lit(MISSING_PLACEHOLDER), F.lit(False))


def with_parsed_fields(df: DataFrame, date_col: str = "date", value_col: str = "value") -> DataFrame:
    """``df`` plus ``date_value``, ``num``, ``missing``, ``bad_date``, ``bad_value`` and ``bad``.

    A date must have the exact shape and be a real calendar day; its parts are
    checked by arithmetic, so no date parser runs and nothing can raise.  A value
    is well formed when it is NULL, the placeholder, a special word or a decimal
    number; white space around the last two is ignored.

    Each expensive part (the number pattern, the trimmed text, the date parts) is
    evaluated once per row in a lower projection and
    only referenced above it.  Catalyst keeps such projections apart rather
    than repeat a costly expression, whereas inside one conditional expression
    it would evaluate the shared part once per branch.
    """
    d, v = F.col(date_col), F.col(value_col)
    parts = df.withColumns(
        {
            "_vt": F.btrim(v, F.lit(" \t\n\v\f\r")),
            "_vshape": v.rlike(NUMBER_SHAPE),
            "_dshape": d.rlike(DATE_SHAPE),
            "_dy": F.substring(d, 1, 4).try_cast("int"),
            "_dm": F.substring(d, 6, 2).try_cast("int"),
            "_dd": F.substring(d, 9, 2).try_cast("int"),
        }
    )
    y, m, dd = F.col("_dy"), F.col("_dm"), F.col("_dd")
    valid_day = (
        F.col("_dshape")
        & (y >= 1)
        & m.between(1, 12)
        & (dd >= 1)
        & (dd <= days_in_month(y, m))
    )
    typed = parts.withColumns(
        {
            # The cast itself ignores surrounding white space.
            "_num0": F.when(F.col("_vshape"), v.try_cast("double")),
            "date_value": F.when(valid_day, F.make_date(y, m, dd)),
            "missing": is_missing(v),
            "bad_value": ~(
                v.isNull() | (v == F.lit(MISSING_PLACEHOLDER)) | F.col("_vt").isin(*SPECIAL_WORDS) | F.col("_vshape")
            ),
        }
    )
    return (
        typed.withColumns(
            {
                "num": F.when(F.abs(F.col("_num0")) <= F.lit(MAX_FINITE), F.col("_num0")),
                "bad_date": F.col("date_value").isNull(),
            }
        )
        .withColumn("bad", F.col("bad_date") | F.col("bad_value"))
        .drop("_vt", "_vshape", "_dshape", "_dy", "_dm", "_dd", "_num0")
    )


def with_parsed_date(df: DataFrame, date_col: str = "date", out: str = "date_value") -> DataFrame:
    """``df`` plus the parsed date ``out`` (NULL when invalid), computed in stages."""
    return with_parsed_fields(df, date_col, date_col).select(*df.columns, F.col("date_value").alias(out))
