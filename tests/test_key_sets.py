"""Keys matched as bits give the rows of an ordinary join, without shuffling the table they are matched with."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from starloom.operators.bridge_analysis import attribute_demand
from starloom.operators.dedup import cascade_delete, flag_reposts
from starloom.operators.keys import with_membership, write_key_set


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_membership_equals_a_set(spark):
    keys = {-65, -1, 0, 63, 64, 127, 2**40 + 1, 2**62}
    values = [*keys, -64, 1, 62, 65, 2**40, 2**62 + 1, None, None]
    key_set = write_key_set(spark.createDataFrame([(k,) for k in [*keys, 64, None]], "k long"), "k")
    found = with_membership(spark.createDataFrame([(v,) for v in values], "v long"), key_set, "v", "inside").collect()
    assert Counter((r.v, r.inside) for r in found) == Counter((v, v in keys) for v in values)
    assert found and with_membership(spark.range(3), write_key_set(spark.range(0), "id"), "id", "x").where("x").count() == 0


def test_repair_leaves_fact_and_links_where_they_lie(spark):
    fact = spark.range(1, 400).select(F.col("id").alias("k"), (F.col("id") % 7).alias("who"), F.lit(20230101).alias("day"))
    links = fact.select("k", F.explode(F.array(F.lit(1), F.lit(2))).alias("m"))
    gone = spark.range(1, 400, 5).select(F.col("id").alias("k"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept, (kept_links,) = cascade_delete(fact, [(links, "k")], gone, "k")
        flagged = flag_reposts(kept, ["who"], "day", "k")
        for df in (flagged, kept_links):
            assert "Exchange hashpartitioning" not in plan(df)
        left = [k for k in range(1, 400) if k % 5 != 1]
        first = {min(k for k in left if k % 7 == who) for who in range(7)}
        assert sorted((r.k, r.original_posting) for r in flagged.collect()) == [(k, k in first) for k in left]
        assert sorted(r.k for r in kept_links.collect()) == sorted([*left, *left])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_each_fact_counts_once_for_an_attribute(spark):
    pick = random.Random(3)
    kinds = {m: "abc"[m % 3] if m else None for m in range(9)}
    links = [(k, pick.randrange(11)) for k in range(500) for _ in range(3)]
    facts = set(range(0, 500, 3))
    expected = Counter(kind for kind in "abc" for k in facts if any(f == k and kinds.get(m) == kind for f, m in links))
    expected[None] = len({f for f, m in links if m == 0 and f in facts})
    df = attribute_demand(
        spark.createDataFrame(links, "k long, m long"), spark.createDataFrame([(k,) for k in facts], "k long"),
        spark.createDataFrame(list(kinds.items()), "m long, kind string"), "k", "m", "kind")
    assert {r.kind: r.postings for r in df.collect()} == dict(expected)
