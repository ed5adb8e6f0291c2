"""Calendar parts and the days-off calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed public days off as (month, day): 1-8 January, 23 February, 8 March, 1 May,
# 9 May, 12 June, 4 November.
FIXED_DAYS_OFF = (
    (1, 1),
    (1, 2),
    (1, 3),
    (1, 4),
    (1, 5),
    (1, 6),
    (1, 7),
    (1, 8),
    (2, 23),
    (3, 8),
    (5, 1),
    (5, 9),
    (6, 12),
    (11, 4),
)

CALENDAR_COLUMNS = (
    "day_of_week",
    "month",
    "quarter",
    "day_of_year",
    "week_of_year",
    "is_weekend",
)


def calendar_features(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Adds weekday (Monday = 0), month, quarter, day of year, ISO week, weekend flag."""
    d = F.col(day_col)
    dow = F.weekday(d).cast("int")
    return df.withColumns(
        {
            "day_of_week": dow,
            "month": F.month(d).cast("int"),
            "quarter": F.quarter(d).cast("int"),
            "day_of_year": F.dayofyear(d).cast("int"),
            "week_of_year": F.weekofyear(d).cast("int"),
            "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
        }
    )


def holiday_calendar(days: DataFrame, listed: DataFrame, day_col: str = "day") -> DataFrame:
    """Distinct days off for every year present in ``days``.

    Each year gets the fixed days off, built with ``make_date`` from a literal array
    exploded per year, plus every listed day of that year whatever its label.
    """
    years = days.select(F.year(day_col).alias("year")).distinct()
    fixed = F.array(
        *[F.struct(F.lit(m).alias("m"), F.lit(d).alias("d")) for m, d in FIXED_DAYS_OFF]
    )
    fixed_days = years.select(
        F.col("year"), F.inline(fixed)
    ).select(F.make_date(F.col("year"), F.col("m"), F.col("d")).alias("day"))
    extra = listed.select(F.col("day")).join(
        F.broadcast(years), F.year("day") == F.col("year"), "left_semi"
    )
    return fixed_days.unionByName(extra).distinct()


def holiday_flag(df: DataFrame, calendar: DataFrame, day_col: str = "day") -> DataFrame:
    """Adds ``holiday`` = 1 when the day is in the (distinct) calendar, else 0."""
    off = calendar.select(F.col("day").alias("_off_day")).distinct().withColumn("_off", F.lit(1))
    return (
        df.join(off, F.col(day_col) == F.col("_off_day"), "left")
        .withColumn("holiday", F.coalesce(F.col("_off"), F.lit(0)).cast("int"))
        .drop("_off_day", "_off")
    )
