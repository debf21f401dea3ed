"""Dense keys equal ``row_number() OVER (ORDER BY ...)`` whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_dense_keys
from tests.conftest import data_dir


def reference_keys(df, cols):
    return df.withColumn("k", F.row_number().over(Window.orderBy(*cols)))


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keys_on_distinct_line_pairs(spark):
    lines = spark.read.parquet(str(data_dir() / "sf0.01" / "lineitem.parquet"))
    pairs = lines.select("l_orderkey", "l_partkey").distinct()
    expected = reference_keys(pairs, ["l_orderkey", "l_partkey"]).select("k", "l_orderkey", "l_partkey")
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            got = assign_dense_keys(pairs, "k", ["l_orderkey", "l_partkey"])
            assert same(got, expected)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_keys_with_distinct_and_start(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (0, "b"), (2, None), (None, "z")]
    df = spark.createDataFrame(rows, "x int, y string")
    got = assign_dense_keys(df, "k", ["x", "y"], start=10, distinct=True).orderBy("k").collect()
    assert [r.k for r in got] == [10, 11, 12, 13]
    assert [(r.x, r.y) for r in got] == [(None, "z"), (0, "b"), (1, "a"), (2, None)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.text("ab", max_size=2))),
                max_size=40, unique=True),
       st.integers(1, 6))
def test_keys_property(spark, rows, partitions):
    df = spark.createDataFrame(rows, "x int, y string").repartition(partitions)
    got = assign_dense_keys(df, "k", ["x", "y"]).collect()
    assert sorted(r.k for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.k)
    keyed = [((r.x is not None, r.x or 0), (r.y is not None, r.y or "")) for r in ordered]
    assert keyed == sorted(keyed)
