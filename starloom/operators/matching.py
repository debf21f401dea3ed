"""Grouping records that describe the same entity: transitive matching on shared values.

Two records match when they share a match value (a normalised name, a web
site, ...); clusters are the connected groups of that relation.  Pairs are
never enumerated: records and their values form a bipartite graph, and every
record's cluster label (the smallest record id reachable) is found by label
propagation -- each value takes the smallest label of its records, each record
the smallest label of its values, then the label of its label -- until no
label changes.  Every round is two aggregations with map-side combining and
three equi-joins, so a value shared by a third of all records is no more
expensive than any other, and lineage is cut with a checkpoint after every
round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_name(col: str | Column) -> Column:
    """Trimmed, inner white space collapsed to one space, case folded.

    Lower case first, then upper, so that every form of a sharp s ends as SS;
    the white space is handled in between, which keeps Spark from merging the two.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " ")))


def match_values(df: DataFrame, id_col: str, values: dict[str, Column]) -> DataFrame:
    """``(id, value)`` edges: one per record and non-NULL match value, tagged by kind."""
    edges = None
    for kind, expr in values.items():
        part = df.select(F.col(id_col).alias("__id"), expr.alias("__v")).where(F.col("__v").isNotNull()).select(
            "__id", F.concat(F.lit(f"{kind}:"), F.col("__v")).alias("__value"))
        edges = part if edges is None else edges.unionByName(part)
    return edges.distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """``(__id, __label)``: the smallest id connected to each id through shared values."""
    edges = edges.checkpoint(eager=True)
    labels = edges.select("__id").distinct().withColumn("__label", F.col("__id")).checkpoint(eager=True)
    while True:
        value_labels = edges.join(labels, "__id").groupBy("__value").agg(F.min("__label").alias("__vl"))
        proposed = edges.join(value_labels, "__value").groupBy("__id").agg(F.min("__vl").alias("__new"))
        stepped = labels.join(proposed, "__id", "left").select(
            "__id", F.least(F.col("__label"), F.coalesce(F.col("__new"), F.col("__label"))).alias("__label"),
            (F.col("__new") < F.col("__label")).alias("__changed"))
        # Pointer jumping: take the label of one's label, which halves long chains per round.
        parents = stepped.select(F.col("__id").alias("__label"), F.col("__label").alias("__grand"))
        updated = stepped.join(parents, "__label", "left").select(
            "__id", F.least(F.col("__label"), F.coalesce(F.col("__grand"), F.col("__label"))).alias("__label"),
            "__changed").checkpoint(eager=True)
        changed = updated.where(F.col("__changed")).limit(1).count()
        labels = updated.select("__id", "__label")
        if changed == 0:
            return labels


def clusters(df: DataFrame, id_col: str, values: dict[str, Column], cluster_col: str = "cluster_id",
             min_size: int = 2) -> DataFrame:
    """``(id, cluster)`` for records in clusters of at least ``min_size`` records."""
    labels = connected_labels(match_values(df, id_col, values))
    sizes = labels.groupBy("__label").agg(F.count(F.lit(1)).alias("__size")).where(F.col("__size") >= min_size)
    return labels.join(sizes, "__label").select(F.col("__id").alias(id_col), F.col("__label").alias(cluster_col))
