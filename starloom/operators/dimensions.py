"""Dimension builders: calendar, conformed, derived and junk dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import calendar_columns, unknown_date_values
from starloom.functions.defaults import UNKNOWN, default_text, defaulted, flag_label
from starloom.model import CalendarDimension, ConformedDimension, DerivedDimension
from starloom.operators.keys import assign_dense_keys


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date, prefix: str = "date_posted") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with its key and attributes."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, max(days, 0)).select(*calendar_columns(d, prefix))


def with_unknown_date(calendar: DataFrame, sentinel: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    """Append the unknown-date member (key ``yyyymmdd`` of ``sentinel``)."""
    spark = calendar.sparkSession
    row = spark.createDataFrame([tuple(unknown_date_values(sentinel))], calendar.schema)
    return calendar.unionByName(row)


def calendar_dimension(spark: SparkSession, spec: CalendarDimension) -> DataFrame:
    """The calendar of ``spec`` with its unknown-date member."""
    return with_unknown_date(date_dimension(spark, spec.start, spec.end, spec.prefix), spec.sentinel)


def conform_dimension(source: DataFrame, spec: ConformedDimension, text_default: str = UNKNOWN) -> DataFrame:
    """Keep the source id as the key, rename the attributes, default NULL text.

    No deduplication: rows sharing a name stay separate members.
    """
    return source.select(
        F.col(spec.source_key).cast("long").alias(spec.key),
        *[default_text(a.source, text_default).alias(a.name) for a in spec.attributes],
    )


def derive_dimension(source: DataFrame, spec: DerivedDimension, text_default: str = UNKNOWN,
                     existing: DataFrame | None = None, start: int = 1) -> DataFrame:
    """Distinct defaulted attribute tuples with dense keys in attribute order.

    Defaults are applied before the distinct, so NULL and a literal
    ``'Unknown'`` become one member.  The distinct runs with map-side partial
    aggregation, so a value held by a third of the rows costs no more than
    any other.  Flag attributes with a label gain their text column (a junk
    dimension: observed combinations only).

    For an increment, ``existing`` holds the members already published: only
    new members are returned, with keys from ``start``.
    """
    members = source.select(*[defaulted(a, text_default) for a in spec.attributes]).distinct()
    if existing is not None:
        members = members.join(existing.select(*spec.natural_key), spec.natural_key, "left_anti")
    keyed = assign_dense_keys(members, spec.key, spec.natural_key, start=start)
    labelled = [flag_label(a) for a in spec.attributes if a.label]
    if labelled:
        keyed = keyed.select("*", *labelled)
    return keyed.select(*spec.columns)


def junk_dimension(source: DataFrame, spec: DerivedDimension, text_default: str = UNKNOWN) -> DataFrame:
    """A junk dimension: observed combinations of texts and flags, NULL flags false, each flag labelled.

    The flags and their labels are declared in ``spec`` (attributes of kind
    flag with a label); it is built like any derived dimension.
    """
    return derive_dimension(source, spec, text_default)


def member_lookup_columns(spec: DerivedDimension, text_default: str = UNKNOWN) -> list:
    """The defaulted attribute columns a source row is matched on."""
    return [defaulted(a, text_default) for a in spec.attributes]
