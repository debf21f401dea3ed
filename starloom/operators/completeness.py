"""Completeness and value-range checks of fact measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import percent_of, round_half_away_int, round_half_even_int
from starloom.operators.quantiles import exact_percentiles


def _completeness_aggs(measures: dict[str, str]) -> list:
    aggs = [F.count(F.lit(1)).alias("total_jobs")]
    for label, m in measures.items():
        aggs.append(F.count(m).alias(f"jobs_with_{label}"))
    return aggs


def _completeness_cols(measures: dict[str, str]) -> list:
    cols = ["total_jobs"]
    for label in measures:
        cols += [f"jobs_with_{label}", percent_of(f"jobs_with_{label}", "total_jobs").alias(f"pct_jobs_with_{label}")]
    return cols


def measure_completeness(fact: DataFrame, measures: dict[str, str]) -> DataFrame:
    """One row: ``total_jobs``, then ``jobs_with_<label>`` and ``pct_jobs_with_<label>`` per measure.

    ``measures`` maps a label to a measure column.  Percentages are exact
    decimals rounded half up to two places.
    """
    return fact.agg(*_completeness_aggs(measures)).select(*_completeness_cols(measures))


def completeness_by_group(fact: DataFrame, dim: DataFrame, key: str, by: str, measures: dict[str, str]) -> DataFrame:
    """:func:`measure_completeness` per attribute ``by`` of a dimension, highest first.

    Facts are first counted per dimension key (partial aggregation keeps that
    cheap even for a member holding a third of the rows); only those counts
    meet the dimension.
    """
    per_key = fact.groupBy(key).agg(*_completeness_aggs(measures))
    count_cols = ["total_jobs"] + [f"jobs_with_{label}" for label in measures]
    grouped = per_key.join(dim.select(key, by), key, "inner").groupBy(by).agg(
        *[F.sum(c).cast("long").alias(c) for c in count_cols])
    first = f"pct_jobs_with_{next(iter(measures))}"
    return grouped.select(by, *_completeness_cols(measures)).orderBy(F.desc_nulls_last(first), by)


def value_range_report(fact: DataFrame, dim: DataFrame, key: str, by: str, primary: str,
                       secondary: str, count_name: str = "job_postings") -> DataFrame:
    """Per group: spread of ``primary`` and range of ``secondary``; groups without ``primary`` dropped.

    min and max of ``primary`` round half away from zero; the exact median
    and the p95 - p05 spread are computed in double and round half to even;
    ``secondary``'s extremes stay unrounded.  Facts are counted per dimension
    key and value first; only those counts meet the dimension.
    """
    p = F.col(primary)
    per_value = fact.groupBy(key, primary).agg(
        F.count(F.lit(1)).alias("__w"), F.min(secondary).alias("__hmin"), F.max(secondary).alias("__hmax"))
    values = per_value.join(dim.select(key, by), key, "inner")
    stats = values.groupBy(by).agg(
        F.min(p).alias("__min"),
        F.max(p).alias("__max"),
        F.min("__hmin").alias("__hmin"),
        F.max("__hmax").alias("__hmax"),
        F.sum("__w").alias(count_name),
    ).join(exact_percentiles(values, by, primary, "__w", [0.05, 0.5, 0.95]), by)
    return stats.select(
        by,
        round_half_away_int(F.col("__min")).alias(f"min_{primary_label(primary)}"),
        round_half_away_int(F.col("__max")).alias(f"max_{primary_label(primary)}"),
        round_half_even_int(F.col("__q")[1]).alias(f"median_{primary_label(primary)}"),
        F.col("__hmin").alias(f"min_{primary_label(secondary)}"),
        F.col("__hmax").alias(f"max_{primary_label(secondary)}"),
        count_name,
        round_half_away_int(F.col("__max") - F.col("__min")).alias(f"range_{primary_label(primary)}"),
        round_half_even_int(F.col("__q")[2] - F.col("__q")[0]).alias(f"range_{primary_label(primary)}_05_95_pct"),
    ).orderBy(F.desc_nulls_last(f"range_{primary_label(primary)}_05_95_pct"), by)


def primary_label(measure: str) -> str:
    """``salary_year_avg`` -> ``year_salary``: the report's name for a measure."""
    parts = measure.split("_")
    if len(parts) >= 3 and parts[-1] == "avg":
        return f"{parts[1]}_{parts[0]}"
    return measure


def approx_quantiles(fact: DataFrame, dim: DataFrame, key: str, by: str, measure: str,
                     fractions=(0.05, 0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``measure`` per group, with the exact count of values.

    ``percentile_approx`` keeps a bounded sketch per group; with accuracy
    ``a`` a returned value's rank is within ``n / a`` of the exact rank.
    """
    m = F.col(measure).cast("double")
    facts = fact.where(F.col(measure).isNotNull()).select(key, measure).join(dim.select(key, by), key, "inner")
    q = F.percentile_approx(m, list(fractions), accuracy)
    stats = facts.groupBy(by).agg(F.count(F.lit(1)).alias("__n"), q.alias("__q"))
    names = [f"p{int(round(f * 100)):02d}" for f in fractions]
    return stats.select(by, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)], "__n")
