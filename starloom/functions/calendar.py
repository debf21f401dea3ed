"""Calendar attributes of a date, as column expressions.

Every expression is a built-in Spark function, so a calendar of any length is
computed in the JVM.  Names are English; weeks are ISO weeks starting Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-date US holidays as MMdd text: New Year, Independence Day, Christmas Day and the day after.
HOLIDAYS_MMDD = ("0101", "0704", "1225", "1226")

# Seasons as inclusive MMdd ranges; the winter break wraps around the new year.
SUMMER_BREAK = ("0701", "0831")
CHRISTMAS_SEASON = ("1115", "1225")
WINTER_BREAK_AFTER = "1225"  # later than this, or
WINTER_BREAK_UNTIL = "0106"  # up to and including this

# Text attributes of the unknown-date row.
UNKNOWN_TEXT = "Unknown"


def date_key(d: Column) -> Column:
    """The ``yyyymmdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_of(value: dt.date) -> int:
    return value.year * 10000 + value.month * 100 + value.day


def iso_weekday0(d: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(d)


def period(mmdd: Column) -> Column:
    return (
        F.when(mmdd.between(*SUMMER_BREAK), F.lit("Summer break"))
        .when(mmdd.between(*CHRISTMAS_SEASON), F.lit("Christmas season"))
        .when((mmdd > F.lit(WINTER_BREAK_AFTER)) | (mmdd <= F.lit(WINTER_BREAK_UNTIL)), F.lit("Winter break"))
        .otherwise(F.lit("Normal"))
    )


def calendar_columns(d: Column, prefix: str) -> list[Column]:
    """The key, the date and its 19 attributes, each named ``<prefix>_<attribute>``."""
    mmdd = F.date_format(d, "MMdd")
    wd = iso_weekday0(d)
    p = prefix
    return [
        date_key(d).alias(f"{p}_key"),
        d.alias(p),
        F.year(d).alias(f"{p}_year"),
        F.month(d).alias(f"{p}_month"),
        F.date_format(d, "MMMM").alias(f"{p}_month_name"),
        F.dayofmonth(d).alias(f"{p}_day"),
        F.dayofyear(d).alias(f"{p}_day_of_year"),
        F.date_format(d, "EEEE").alias(f"{p}_weekday_name"),
        F.weekofyear(d).alias(f"{p}_calendar_week"),
        F.date_format(d, "dd.MM.yyyy").alias(f"{p}_formatted_date"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias(f"{p}_quartal"),
        F.date_format(d, "yyyy/'Q'Q").alias(f"{p}_year_quartal"),
        F.date_format(d, "yyyy/MM").alias(f"{p}_year_month"),
        F.format_string("%04d/%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d)).alias(
            f"{p}_year_calendar_week"
        ),
        F.when(wd >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias(f"{p}_weekend"),
        F.when(mmdd.isin(*HOLIDAYS_MMDD), F.lit("Holiday")).otherwise(F.lit("No holiday")).alias(
            f"{p}_american_holiday"
        ),
        period(mmdd).alias(f"{p}_period"),
        F.date_sub(d, wd).alias(f"{p}_cw_start"),
        F.date_add(d, F.lit(6) - wd).alias(f"{p}_cw_end"),
        F.trunc(d, "month").alias(f"{p}_month_start"),
        F.last_day(d).alias(f"{p}_month_end"),
    ]


def unknown_date_values(sentinel: dt.date) -> list:
    """Attributes of the unknown-date row, in :func:`calendar_columns` order.

    Numbers are the sentinel's own parts with week, day of year 1; texts are
    ``'Unknown'``; the week runs 1899-12-25 to 1899-12-31 and the month is
    January 1900, the fixed values of the unknown member.
    """
    return [
        date_key_of(sentinel),
        sentinel,
        sentinel.year,
        1,
        UNKNOWN_TEXT,
        1,
        1,
        UNKNOWN_TEXT,
        1,
        UNKNOWN_TEXT,
        UNKNOWN_TEXT,
        UNKNOWN_TEXT,
        UNKNOWN_TEXT,
        UNKNOWN_TEXT,
        UNKNOWN_TEXT,
        UNKNOWN_TEXT,
        UNKNOWN_TEXT,
        dt.date(1899, 12, 25),
        dt.date(1899, 12, 31),
        dt.date(1900, 1, 1),
        dt.date(1900, 1, 31),
    ]
