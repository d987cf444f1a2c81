"""The calendar dimension and date-key lookups.

The calendar is generated with ``spark.range`` from two dates, so its size
is known from its parameters before any job runs: joins against it are
broadcast only when that size is within :data:`BROADCAST_MAX_DAYS`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default calendar range and the day numbered 1.
CALENDAR_START = dt.date(2005, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
DAY_ONE = dt.date(2005, 1, 1)

# Largest calendar broadcast to every task (about 2,700 years of days).
BROADCAST_MAX_DAYS = 1_000_000

CALENDAR_COLUMNS: tuple[str, ...] = (
    "date_sk", "full_date", "day_since_2005", "month_since_2005", "day_of_week",
    "calendar_month", "calendar_year", "calendar_year_month", "day_of_month",
    "day_of_year", "week_of_year_sunday", "year_week_sunday", "week_sunday_start",
    "week_of_year_monday", "year_week_monday", "week_monday_start", "holiday", "day_type",
)


def day_number(d: Column) -> Column:
    """Calendar day number, 2005-01-01 being day 1."""
    return (F.datediff(d, F.lit(DAY_ONE)) + 1).cast("int")


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, with 18 calendar attributes.

    Week numbers follow the Sunday-first and Monday-first conventions of C's
    ``%U`` and ``%W`` plus one (not ISO weeks); a Sunday's Sunday-week start
    is the Sunday before it.
    """
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError(f"empty calendar: {start} to {end}")
    d = F.col("full_date")
    dow_sun = F.dayofweek(d)          # 1 = Sunday .. 7 = Saturday
    dow_mon = F.weekday(d)            # 0 = Monday .. 6 = Sunday
    doy = F.dayofyear(d)
    week_sun = (F.floor((doy + 7 - dow_sun) / 7) + 1).cast("int")
    week_mon = (F.floor((doy + 6 - dow_mon) / 7) + 1).cast("int")
    base = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    return base.select(
        day_number(d).alias("date_sk"),
        d,
        day_number(d).alias("day_since_2005"),
        ((F.year(d) - 2005) * 12 + F.month(d)).cast("int").alias("month_since_2005"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.date_format(d, "MMMM").alias("calendar_month"),
        F.date_format(d, "yyyy").alias("calendar_year"),
        F.date_format(d, "yyyy-MMM").alias("calendar_year_month"),
        F.dayofmonth(d).alias("day_of_month"),
        doy.alias("day_of_year"),
        week_sun.alias("week_of_year_sunday"),
        F.format_string("%d-W%02d", F.year(d), week_sun).alias("year_week_sunday"),
        F.date_sub(d, dow_mon + 1).alias("week_sunday_start"),
        week_mon.alias("week_of_year_monday"),
        F.format_string("%d-W%02d", F.year(d), week_mon).alias("year_week_monday"),
        F.date_sub(d, dow_mon).alias("week_monday_start"),
        F.lit("Non-Holiday").alias("holiday"),
        F.when(dow_mon >= 5, "Weekend").otherwise("Weekday").alias("day_type"),
    )


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return (end - start).days + 1


def calendar_side(calendar: DataFrame, days: int) -> DataFrame:
    """The calendar hinted for broadcast when its known size allows it."""
    return F.broadcast(calendar) if days <= BROADCAST_MAX_DAYS else calendar


def date_key_lookup(staged: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """Each staged row with ``date_key`` = the calendar key of its crawl day, NULL if none."""
    cal = calendar_side(calendar.select("full_date", "date_sk"), days)
    joined = staged.join(cal, F.to_date(staged["crawled_at"]) == cal["full_date"], "left")
    return joined.select("file_name", "record_no", "loaded_at", "crawled_at",
                         F.col("date_sk").alias("date_key"))


def date_key_misses(staged: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """Crawl days of staged rows that the calendar lacks, with row counts.

    Rows are counted per day before the anti join, so the join sees one row
    per day however many listings there are.
    """
    per_day = staged.groupBy(F.to_date("crawled_at").alias("day")).agg(F.count("*").alias("rows"))
    cal = calendar_side(calendar.select("full_date"), days)
    missing = per_day.join(cal, per_day["day"] == cal["full_date"], "left_anti")
    return missing.select("day", F.col("rows").cast("bigint"))


def date_key_resync_counts(keyed: DataFrame) -> DataFrame:
    """Rows, rows with a calendar key and rows without one."""
    return keyed.agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count("date_key").cast("bigint").alias("keyed"),
        F.count_if(F.col("date_key").isNull()).cast("bigint").alias("missing"),
    )
