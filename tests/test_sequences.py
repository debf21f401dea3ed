"""Bucketed previous/next rows and running counts equal plain windows, also when one key dominates."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import sequences
from tests.conftest import normal_rows


def test_bucketed_operators_match_windows(spark):
    # Made-up rows: key 1 holds most of them, so its run is cut into several buckets.
    rows = [(1, t, t % 3 == 0, f"v{t}") for t in range(300)]
    rows += [(k, t, t % 2 == 0, f"w{k}-{t}") for k in range(2, 40) for t in range(k % 4 + 1)]
    df = spark.createDataFrame(rows, "k long, t long, f boolean, v string")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    # Keep the small range partitions apart, so that the cross-bucket steps are exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        b = sequences.bucketed(df, "k", "t")
        assert b.select(sequences.BUCKET).where(F.col("k") == 1).distinct().count() > 1
        prev = sequences.neighbour(b, "k", "t", ["v"], "prev", "p_")
        nxt = sequences.neighbour(b, "k", "t", ["t"], "next", "n_")
        counted = sequences.running_count(b, "k", "t", "f", "c")
        w = Window.partitionBy("k").orderBy("t")
        expected = df.select(
            "k", "t", F.lag("v").over(w).alias("p_v"), F.lead("t").over(w).alias("n_t"),
            F.sum(F.col("f").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"))
        got = prev.join(nxt.select("k", "t", "n_t"), ["k", "t"]).join(counted.select("k", "t", "c"), ["k", "t"])
        assert normal_rows(got.select("k", "t", "p_v", "n_t", "c").collect()) == normal_rows(expected.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
