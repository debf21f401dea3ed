"""Mixing sources to target weights by repeating and dropping whole documents.

The words of every source are counted; the source's target divided by that
count is its repetition rate.  A document is taken floor(rate) times, and once
more with a probability equal to the fraction, decided by a hash of its id.

All of it is DataFrame expressions.  Sources are numbered and levelled by
distributed jobs, so their number is not limited, and a source with a third of
all rows is counted with map-side aggregation.

The hash takes a seed.  Of ``SEEDS`` seeds each source uses the one whose
draws come nearest to its target, so that a source of few or very uneven
documents is not left far off by chance.  The same input always gives the same
mix.

Odd input: a NULL text has size 0.  A NULL source is a source of its own, the
last one.  A source without words has target 0 and is not taken.  Repeated
rows are drawn alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.llm.native import words_of
from starloom.operators.keys import assign_dense_keys
from starloom.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEEDS = 32


def _level(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target``: words by weight, none above its cap, the excess shared again by weight.

    Capped sources stay capped when the excess is shared again, because the
    words per weight only rise; the loop ends when no further source is capped.
    """
    cap = F.col("source_size") * most_repeats
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        state = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, cap).otherwise(0)).alias("held"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open"), F.count_if(full).alias("capped")).first()
        if state["capped"] == capped or not state["open"]:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))
        capped = state["capped"]
        level = (state["all"] - state["held"]) / state["open"]


def _draw(seed: Column | int) -> Column:
    """A number in [0, 1) from the document's id and a seed."""
    return F.pmod(F.xxhash64("doc_id", seed if isinstance(seed, Column) else F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def source_rates(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source of ``sized(doc_id, source, size)``: its size, target, repetition rate and hash seed."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = assign_dense_keys(totals.withColumn("unnamed", F.col("source").isNull()), "place", ["unnamed", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    levelled = _level(stored(placed.select("source", "source_size", weight.alias("weight")), "sources"), most_repeats)
    rates = stored(levelled.select("source", "source_size", "target", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")), "rates")
    fraction = F.col("rate") - F.floor("rate")
    drawn = sized.join(rates, sized.source.eqNullSafe(rates.source)).groupBy(rates.source).agg(
        *[F.sum(F.when(_draw(s) < fraction, F.col("size")).otherwise(0)).alias(f"extra_{s}") for s in range(SEEDS)])
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"extra_{s}") - wanted), F.lit(s).alias("seed"))
                                    for s in range(SEEDS)]))["seed"]
    found = drawn.withColumnRenamed("source", "drawn_source")
    return stored(rates.join(found, rates.source.eqNullSafe(found.drawn_source)).select(
        "source", "source_size", "target", "rate", nearest.alias("seed")), "rates")


def _copies(rate: Column, seed: Column) -> Column:
    """How often the mix takes a document."""
    return (F.floor(rate) + F.when(_draw(seed) < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _sizes(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", "source", F.size(words_of("text")).cast("long").alias("size")), "sizes")


def mixing_plan(documents: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and ``copies``, how often the mix takes it."""
    sized = _sizes(documents)
    rates = source_rates(sized).withColumnRenamed("source", "rated")
    return sized.join(rates, sized.source.eqNullSafe(rates.rated)).select(
        "doc_id", "size", "source_size", "target", _copies(F.col("rate"), F.col("seed")).alias("copies"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with unchanged columns."""
    rates = source_rates(_sizes(documents))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.col("source").alias("own_source"))
    found = rows.join(rates, rows.own_source.eqNullSafe(rates.source))
    copies = F.array_repeat(F.lit(1), _copies(F.col("rate"), F.col("seed")))
    return found.select("row", F.explode(copies)).select("row.*")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    plan = mixing_plan(spark.read.parquet(table_path(source_dir, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
