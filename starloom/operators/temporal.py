"""Volume over time: sentinel dates, monthly and weekly counts, daily change and anomalies.

Facts are always counted per date key first; only those counts (one per
day) meet the calendar, which is bounded by its date range and broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import date_key_of


def unknown_date_count(fact: DataFrame, date_key: str, sentinel: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    """Facts on the unknown-date member; the key is derived from the sentinel date."""
    return fact.agg(F.count_if(F.col(date_key) == F.lit(date_key_of(sentinel))).alias("count"))


def daily_counts(fact: DataFrame, date_key: str) -> DataFrame:
    return fact.groupBy(date_key).agg(F.count(F.lit(1)).alias("__n"))


def volume_by(fact: DataFrame, calendar: DataFrame, date_key: str, calendar_key: str, attribute: str,
              name: str) -> DataFrame:
    """Facts per calendar attribute (``name``, ``count``), ascending; empty values absent."""
    cal = F.broadcast(calendar.select(F.col(calendar_key).alias(date_key), F.col(attribute).alias(name)))
    return (
        daily_counts(fact, date_key).join(cal, date_key, "inner")
        .groupBy(name).agg(F.sum("__n").cast("long").alias("count")).orderBy(name)
    )


def daily_change(fact: DataFrame, calendar: DataFrame, date_key: str, calendar_key: str, calendar_date: str,
                 start: dt.date, end: dt.date, empty_day: int = 0) -> DataFrame:
    """Count for every calendar day from ``start`` to ``end`` and its change from the day before.

    A day without facts counts ``empty_day`` (0).  The lag runs over one row
    per day, so its single-partition window is bounded by the calendar.
    """
    days = calendar.where(F.col(calendar_date).between(F.lit(start), F.lit(end))).select(
        F.col(calendar_key).alias(date_key), F.col(calendar_date).alias("date_posted"))
    counts = daily_counts(fact, date_key)
    per_day = days.join(counts, date_key, "left").select(
        "date_posted", F.coalesce(F.col("__n"), F.lit(empty_day)).cast("long").alias("postings"))
    w = Window.orderBy("date_posted")
    prv = F.lag("postings").over(w)
    return per_day.select("date_posted", "postings", prv.alias("prv_day")).withColumn(
        "diff_vs_prv_day", F.col("postings") - F.col("prv_day"))


def volume_anomalies(daily: DataFrame, threshold: float = 0.5, exclude=(), base: str = "current") -> DataFrame:
    """Days whose change exceeds ``threshold`` times the ``base`` day's count.

    ``base='current'`` compares with the day itself (a 50% threshold means a
    fall of more than a third or a rise to more than double); ``'previous'``
    with the day before.  Multiplying instead of dividing keeps empty days
    safe.  ``exclude`` days are dropped after the change is computed.
    """
    if base not in ("current", "previous"):
        raise ValueError("base must be 'current' or 'previous'")
    ref = F.col("postings") if base == "current" else F.col("prv_day")
    cond = F.col("diff_vs_prv_day").isNotNull() & (F.abs(F.col("diff_vs_prv_day")) > F.lit(threshold) * ref)
    if exclude:
        cond = cond & ~F.col("date_posted").isin(*[F.lit(d) for d in exclude])
    return daily.where(cond)


def anomaly_directions(anomalies: DataFrame) -> DataFrame:
    """Anomalous days counted by direction: ``'+'`` up, ``'-'`` down."""
    direction = F.when(F.col("diff_vs_prv_day") > 0, F.lit("+")).otherwise(F.lit("-"))
    return anomalies.groupBy(direction.alias("up_down_vs_prv_day")).agg(F.count(F.lit(1)).alias("count"))


def volume_episodes(daily: DataFrame, high: float = 1.5, low: float = 0.5, weeks: int = 4, exclude=()) -> DataFrame:
    """Longest runs of days with far more or far fewer postings than usual on their weekdays.

    ``daily`` has one row for every day.  Usual is the median of the same
    weekday in the ``weeks`` before and after, as far as ``daily`` reaches, so
    a weekly rhythm raises no alarm.  ``exclude`` days are never high or low.
    Its windows run over one row per day, bounded by the calendar.
    """
    by_day = Window.orderBy("date_posted")
    around = [side("postings", 7 * week).over(by_day) for week in range(1, weeks + 1) for side in (F.lag, F.lead)]
    days = daily.select("date_posted", "postings", F.array_sort(F.array_compact(F.array(*around))).alias("usual"))
    count = F.size("usual")
    middle = [F.get("usual", F.floor((count - odd) / 2).cast("int")) for odd in (1, 0)]
    judged = days.withColumn("expected", (middle[0] + middle[1]) / 2)
    direction = F.when(F.col("postings") > high * F.col("expected"), "+").when(
        F.col("postings") < low * F.col("expected"), "-")
    odd_days = judged.withColumn("direction", direction).where(F.col("direction").isNotNull())
    if exclude:
        odd_days = odd_days.where(~F.col("date_posted").isin(*[F.lit(d) for d in exclude]))
    # Consecutive days of one direction keep the same distance from their number.
    place = F.row_number().over(Window.partitionBy("direction").orderBy("date_posted"))
    runs = odd_days.withColumn("run", F.date_sub("date_posted", place))
    return runs.groupBy("direction", "run").agg(
        F.min("date_posted").alias("first_date"), F.max("date_posted").alias("last_date"),
        F.sum("postings").alias("postings"), F.sum("expected").alias("expected_postings")).select(
        "first_date", "last_date", "direction", "postings", "expected_postings")
