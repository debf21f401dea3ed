"""Fact and bridge loading: the load window, key lookups, fact and bridge builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import date_key, date_key_of
from starloom.functions.defaults import UNKNOWN
from starloom.model import DerivedDimension, StarModel
from starloom.operators.dimensions import member_lookup_columns
from starloom.operators.keys import assign_dense_keys

END_MODES = ("day", "midnight")
NULL_DATE_MODES = ("drop", "sentinel")


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; compared with the raw column it reaches the Parquet scan."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def window_condition(ts: str, start: dt.datetime, end: dt.datetime, end_mode: str = "day",
                     null_dates: str = "drop") -> Column:
    """Rows from ``start`` inclusive to ``end``.

    ``end_mode='day'`` keeps everything before ``end`` (exclusive), so the last
    day is kept whole.  ``end_mode='midnight'`` stops at the last day's
    00:00:00 inclusive, which loses that day's later rows.  NULL timestamps are
    dropped, or kept with ``null_dates='sentinel'``.
    """
    if end_mode not in END_MODES:
        raise ValueError(f"end_mode must be one of {END_MODES}")
    if null_dates not in NULL_DATE_MODES:
        raise ValueError(f"null_dates must be one of {NULL_DATE_MODES}")
    c = F.col(ts)
    if end_mode == "day":
        cond = (c >= ntz(start)) & (c < ntz(end))
    else:
        cond = (c >= ntz(start)) & (c <= ntz(end - dt.timedelta(days=1)))
    if null_dates == "sentinel":
        cond = cond | c.isNull()
    return cond


def load_window(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime, end_mode: str = "day",
                null_dates: str = "drop") -> DataFrame:
    """Raw rows inside the calendar's range, unchanged (see :func:`window_condition`)."""
    return df.where(window_condition(ts, start, end, end_mode, null_dates))


def lookup_keys(df: DataFrame, dim: DataFrame, spec: DerivedDimension) -> DataFrame:
    """Attach ``spec.key`` by matching the dimension's defaulted attributes.

    ``df`` must already hold the attributes under the dimension's names (see
    :func:`defaulted_attributes`).  A left join keeps every row; Spark
    broadcasts the dimension when its size allows and otherwise shuffles both
    sides, splitting hot members with adaptive skew handling.
    """
    members = dim.select(spec.key, *spec.natural_key)
    return df.join(members, on=spec.natural_key, how="left").drop(*spec.natural_key)


def defaulted_attributes(specs: list[DerivedDimension], text_default: str = UNKNOWN) -> list[Column]:
    cols = []
    for spec in specs:
        cols.extend(member_lookup_columns(spec, text_default))
    return cols


def posting_day_key(ts: str, sentinel: dt.date) -> Column:
    """``yyyymmdd`` of the timestamp's day, no time-zone shift; NULL goes to the sentinel."""
    return F.coalesce(date_key(F.col(ts).cast("date")), F.lit(date_key_of(sentinel)))


def lookup_date_key(df: DataFrame, calendar: DataFrame, ts: str, key_column: str, calendar_key: str,
                    calendar_date: str, sentinel: dt.date) -> DataFrame:
    """Attach the calendar key of the row's day; NULL when the day is not in the calendar.

    The calendar is bounded by its date range, so it is broadcast.
    """
    day = F.coalesce(F.col(ts).cast("date"), F.lit(sentinel))
    cal = calendar.select(F.col(calendar_date).alias("__day"), F.col(calendar_key).alias(key_column))
    return df.withColumn("__day", day).join(F.broadcast(cal), "__day", "left").drop("__day")


def fact_rows(postings: DataFrame, model: StarModel, dims: dict[str, DataFrame], end_mode: str = "day",
              null_dates: str = "drop") -> DataFrame:
    """Fact rows before keys: window, four key lookups, date key, measures."""
    f = model.fact
    specs = [model.derived_by_table(t) for t in f.lookups]
    rows = load_window(postings, f.timestamp, f.window_start, f.window_end, end_mode, null_dates).select(
        *[F.col(src).alias(col) for col, src in f.passthrough],
        posting_day_key(f.timestamp, model.calendar.sentinel).alias(f.date_key),
        *[F.col(m) for m in f.measures],
        *defaulted_attributes(specs, model.text_default),
    )
    # Smallest dimensions first: Spark broadcasts those, and their attributes
    # leave the rows before any dimension that needs a shuffle is joined.
    for spec in sorted(specs, key=lambda s: dims[s.table].count()):
        rows = lookup_keys(rows, dims[spec.table], spec)
    return rows.select(*fact_columns(model)[1:])


def fact_columns(model: StarModel) -> list[str]:
    f = model.fact
    return (
        [f.key]
        + [col for col, _ in f.passthrough]
        + [model.derived_by_table(t).key for t in f.lookups]
        + [f.date_key]
        + list(f.measures)
    )


def build_fact(postings: DataFrame, model: StarModel, dims: dict[str, DataFrame], end_mode: str = "day",
               null_dates: str = "drop", loaded: DataFrame | None = None, start: int = 1) -> DataFrame:
    """The fact: one row per distinct loaded posting, keys in ``(date_key, job_id)`` order.

    Identical rows (a replayed posting) collapse into one; postings that differ
    only in their id stay separate.  The raw postings are scanned and joined
    once: the collapsed rows are what the key assignment samples and orders.

    For an increment, ``loaded`` is the fact already published: postings whose
    id it holds are skipped, and new keys run from ``start``.
    """
    f = model.fact
    rows = fact_rows(postings, model, dims, end_mode, null_dates)
    if loaded is not None:
        rows = rows.join(loaded.select(f.business_key), f.business_key, "left_anti")
    rest = [c for c in rows.columns if c not in (f.date_key, f.business_key)]
    order = [f.date_key, f.business_key] + rest
    return assign_dense_keys(rows, f.key, order, start=start, partition_by=[f.date_key, f.business_key],
                             distinct=True)


def build_bridge(links: DataFrame, fact: DataFrame, model: StarModel, start: int = 1) -> DataFrame:
    """Swap the source posting id for the fact key, drop links to unloaded postings, dedup, add keys.

    Keys run from ``start`` in ``(fact key, member key)`` order.
    """
    b = model.bridge
    f = model.fact
    pairs = links.select(
        F.col(b.source_fact_id).alias(f.business_key), F.col(b.source_member_id).cast("long").alias(b.member_key)
    ).join(fact.select(f.business_key, f.key), f.business_key, "inner").select(
        F.col(f.key).alias(b.fact_key), b.member_key
    )
    return assign_dense_keys(pairs, b.key, [b.fact_key, b.member_key], start=start, distinct=True)
