"""Questions the fact-to-member bridge answers: demand, pay and co-occurrence per member.

Facts are reduced to the rows of interest (e.g. original postings) and
semi-joined to the bridge on the fact key; counts are taken per member key
before the member's attributes are attached, so only one row per member meets
the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import percent_of
from starloom.operators.keys import bit_of, key_words, word_of
from starloom.operators.quantiles import exact_percentiles


def linked_members(bridge: DataFrame, facts: DataFrame, fact_key: str, member_key: str) -> DataFrame:
    """``(fact_key, member_key)`` links of the given facts."""
    return bridge.select(fact_key, member_key).join(facts.select(fact_key), fact_key, "left_semi")


def member_demand(bridge: DataFrame, facts: DataFrame, members: DataFrame, fact_key: str, member_key: str,
                  attributes: list[str], count_name: str = "postings") -> DataFrame:
    """Facts linked to each member, with the member's attributes; largest first.

    The bridge holds each (fact, member) pair once, so counting links counts facts.
    """
    counts = linked_members(bridge, facts, fact_key, member_key).groupBy(member_key).agg(
        F.count(F.lit(1)).alias(count_name))
    return counts.join(members.select(member_key, *attributes), member_key, "inner").select(
        member_key, *attributes, count_name).orderBy(F.desc(count_name), member_key)


def attribute_demand(bridge: DataFrame, facts: DataFrame, members: DataFrame, fact_key: str, member_key: str,
                     attribute: str, count_name: str = "postings") -> DataFrame:
    """Facts linked to at least one member of each ``attribute`` value.

    A fact counts once for a value however many of its members have it.  Fact
    keys are compared as bits of 64-bit words, so a task holds and sends one
    row for up to 64 facts of a value instead of one for each.
    """
    linked = bridge.select(fact_key, member_key).join(members.select(member_key, attribute), member_key)
    words = linked.groupBy(attribute, word_of(fact_key).alias("word")).agg(F.bit_or(bit_of(fact_key)).alias("linked"))
    both = words.join(key_words(facts, fact_key), "word").select(
        attribute, F.bit_count(F.col("linked").bitwiseAND(F.col("bits"))).alias("n"))
    return both.where(F.col("n") > 0).groupBy(attribute).agg(F.sum("n").cast("long").alias(count_name))


def member_median(bridge: DataFrame, facts: DataFrame, members: DataFrame, fact_key: str, member_key: str,
                  measure: str, attributes: list[str], count_name: str, median_name: str) -> DataFrame:
    """Exact interpolated median of a fact measure over the facts linked to each member.

    Facts without the measure are left out.
    """
    valued = facts.where(F.col(measure).isNotNull()).select(fact_key, measure)
    links = bridge.select(fact_key, member_key).join(valued, fact_key, "inner")
    counts = links.groupBy(member_key, measure).agg(F.count(F.lit(1)).alias("__w"))
    stats = exact_percentiles(counts, member_key, measure, "__w", [0.5])
    return stats.join(members.select(member_key, *attributes), member_key, "inner").select(
        member_key, *attributes, F.col("__n").alias(count_name), F.col("__q")[0].alias(median_name))


def member_pairs(bridge: DataFrame, facts: DataFrame, fact_key: str, member_key: str,
                 count_name: str = "postings") -> DataFrame:
    """Co-occurrence counts of member pairs ``a < b`` over the given facts.

    The links are partitioned once by fact key; the self-join on the fact key
    then runs inside each partition and feeds a partial aggregation in the same
    stage, so only one partial count per pair and partition is shuffled.  A
    fact contributes the pairs of its own members only, which the bridge's
    uniqueness bounds by the size of the member dimension.
    """
    links = linked_members(bridge, facts, fact_key, member_key).repartition(fact_key)
    a = links.select(fact_key, F.col(member_key).alias(f"{member_key}_a"))
    b = links.select(fact_key, F.col(member_key).alias(f"{member_key}_b"))
    pairs = a.join(b, fact_key, "inner").where(F.col(f"{member_key}_a") < F.col(f"{member_key}_b"))
    return pairs.groupBy(f"{member_key}_a", f"{member_key}_b").agg(F.count(F.lit(1)).alias(count_name))


def share_by(facts: DataFrame, dims: list[tuple[DataFrame, str]], by: str, condition: Column,
             total_name: str, part_name: str, pct_name: str) -> DataFrame:
    """Per attribute ``by``: facts, facts meeting ``condition`` and their exact percentage.

    Facts are first counted per combination of dimension keys, so the joins
    see one row per combination instead of one per fact.
    """
    keys = [k for _, k in dims]
    per_keys = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    for dim, key in dims:
        per_keys = per_keys.join(dim, key, "inner")
    return per_keys.groupBy(by).agg(
        F.sum("__n").cast("long").alias(total_name),
        F.coalesce(F.sum(F.when(condition, F.col("__n"))), F.lit(0)).cast("long").alias(part_name),
    ).select(by, total_name, part_name, percent_of(part_name, total_name).alias(pct_name))
