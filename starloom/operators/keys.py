"""Dense, repeatable surrogate keys.

A global ``row_number()`` runs in a single task, and
``monotonically_increasing_id`` leaves gaps and depends on the file layout.
:func:`assign_dense_keys` gives the same keys as
``row_number() OVER (ORDER BY order_by)`` while every step stays parallel:

1. range-partition on the sort key and sort each partition;
2. write the sorted rows, each with its partition number and its position in
   the partition, to a table in the shared folder.  The positions are fixed
   once written, so a lost executor or a recomputed stage cannot renumber
   anything, and later steps read a short lineage;
3. count the rows of every partition (one row per partition) and turn the
   counts into running offsets;
4. key = offset of the partition + position inside it + ``start``.

The offsets table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import scratch_dir

_PID = "__part"
_POS = "__pos"
_OFF = "__off"
_COPY = "__copy"
_WORD = "__word"
_BITS = "__bits"
# 64 dense keys each: 134 million keys in about 50 MB.
BROADCAST_WORDS = 1 << 21
_HASH = "__hash"
_LIKE = "__like"
_BLOCK = "__block"
_EVEN = "__even"
_OWN = "__own"
# 1024 keys each.
BLOCK_BITS = 10
_PACK = "__pack"
_HALF = 1 << 31
# Keys whose values are sent to every executor at once: about 60 MB.
PACKED_KEYS = 1 << 23


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_dense_keys(
    df: DataFrame,
    key: str,
    order_by: list,
    start: int = 1,
    partition_by: list | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``key`` running ``start .. start+n-1`` without gaps in ``order_by`` order.

    ``order_by`` must order the rows totally (ties would be numbered in an
    arbitrary order).  ``partition_by`` optionally names a prefix of
    ``order_by`` to range-partition on, which is cheaper to sample.  With
    ``distinct=True`` duplicate rows are removed once the range partitioning
    and the sort have brought them together, so they need neither a shuffle nor
    a hash table of their own.  NULLs sort first.
    """
    spark = df.sparkSession
    order = _cols(order_by)
    named = all(isinstance(c, str) for c in order_by)
    source = df.distinct() if distinct and not named else df
    ranged = source.repartitionByRange(*_cols(partition_by or order_by))
    if distinct and named:
        equal = Window.partitionBy(*order_by, *[c for c in df.columns if c not in order_by]).orderBy(order_by[0])
        ranged = ranged.withColumn(_COPY, F.row_number().over(equal)).where(F.col(_COPY) == 1).drop(_COPY)
    ranged = ranged.sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    positioned = ranged.select(
        "*", pid.alias(_PID), (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias(_POS))
    path = scratch_dir(spark, "ordered")
    positioned.write.parquet(path)
    fixed = spark.read.schema(positioned.schema).parquet(path)

    counts = fixed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
    )
    keyed = fixed.join(F.broadcast(offsets), _PID).withColumn(
        key, (F.col(_OFF) + F.col(_POS) + F.lit(start)).cast("long")
    )
    return keyed.select(key, *df.columns)


def key_words(df: DataFrame, key: str) -> DataFrame:
    """The keys of ``df`` as bits of 64-bit words: ``word, bits`` and the ``rows`` of each word.

    Generated keys are dense and stored in order, so each task combines 64
    rows into one before anything is shuffled.
    """
    return df.groupBy(word_of(key).alias("word")).agg(F.bit_or(bit_of(key)).alias("bits"), F.count(F.lit(1)).alias("rows"))


def word_of(key: str) -> Column:
    """The word that holds an integer key."""
    return F.shiftright(F.col(key).cast("long"), 6)


def bit_of(key: str) -> Column:
    """The word with only the key's own bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(key).cast("long").bitwiseAND(63).cast("int"))


def write_key_set(keys: DataFrame, key: str) -> DataFrame:
    """The set of integer ``keys`` as written words: about one bit for each dense key.

    Up to ``BROADCAST_WORDS`` words are sent to every executor, so that a table
    is matched with the set where it lies instead of being shuffled.
    """
    spark = keys.sparkSession
    path = scratch_dir(spark, "key-set")
    words = key_words(keys, key).select(F.col("word").alias(_WORD), F.col("bits").alias(_BITS))
    words.write.parquet(path)
    written = spark.read.schema(words.schema).parquet(path)
    return F.broadcast(written) if written.count() <= BROADCAST_WORDS else written


def with_membership(df: DataFrame, key_set: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: whether the row's ``key`` is in a set from :func:`write_key_set` (false for NULL)."""
    found = F.coalesce(F.col(_BITS).bitwiseAND(bit_of(key)) != 0, F.lit(False))
    return df.withColumn(_WORD, word_of(key)).join(key_set, _WORD, "left").select(*df.columns, found.alias(name))


def _hash_bit(columns: list[str]) -> Column:
    return F.xxhash64(*columns).bitwiseAND(64 * BROADCAST_WORDS - 1)


def write_row_set(rows: DataFrame, columns: list[str]) -> DataFrame:
    """What ``rows`` hold in ``columns``, as bits of a hash, for :func:`rows_like`.

    However many the rows, the set is small enough to be sent to every executor.
    """
    return write_key_set(rows.select(_hash_bit(columns).alias(_HASH)), _HASH)


def rows_like(df: DataFrame, row_set: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``df`` that equal one of the set in ``columns``, NULLs included, and a few others with the same hash.

    It leaves little of a large table to a join with few rows, without
    shuffling the table.  The columns must have the types they had in the set.
    """
    hashed = df.withColumn(_HASH, _hash_bit(columns))
    return with_membership(hashed, row_set, _HASH, _LIKE).where(_LIKE).select(*df.columns)


def write_block_values(values: DataFrame, key: str, value: str) -> tuple[DataFrame, DataFrame]:
    """A ``value`` for each integer ``key``, written as one row per block of neighbouring keys that share it.

    Keys given in the order of the value, such as fact keys and posting months,
    have few blocks with several values; only their keys are listed one by one.
    """
    spark = values.sparkSession
    numbered = values.select(F.shiftright(F.col(key).cast("long"), BLOCK_BITS).alias(_BLOCK), key, value)
    even = F.when(F.min(value) == F.max(value), F.min(value))
    found = numbered.groupBy(_BLOCK).agg(even.alias(_EVEN))
    path = scratch_dir(spark, "key-blocks")
    found.write.parquet(path)
    blocks = spark.read.schema(found.schema).parquet(path)
    if blocks.count() <= BROADCAST_WORDS:
        blocks = F.broadcast(blocks)
    single = numbered.join(blocks.where(F.col(_EVEN).isNull()), _BLOCK, "left_semi").select(key, F.col(value).alias(_OWN))
    path = scratch_dir(spark, "mixed-blocks")
    single.write.parquet(path)
    return blocks, spark.read.schema(single.schema).parquet(path)


def with_block_value(df: DataFrame, written: tuple[DataFrame, DataFrame], key: str, name: str) -> DataFrame:
    """Add ``name``: the value of the row's ``key`` from :func:`write_block_values`; rows without one are left out."""
    blocks, single = written
    single = single.withColumnRenamed(single.columns[0], key)
    placed = df.withColumn(_BLOCK, F.shiftright(F.col(key).cast("long"), BLOCK_BITS)).join(blocks, _BLOCK)
    value = F.coalesce(_EVEN, _OWN)
    return placed.join(single, key, "left").where(value.isNotNull()).select(*df.columns, value.alias(name))


def write_packed_values(values: DataFrame, key: str, value: str) -> DataFrame:
    """An int ``value`` for each unique integer ``key``, written with 16 keys to a row; read it with :func:`packed_parts`."""
    spark = values.sparkSession
    place = F.col(key).bitwiseAND(15).cast("int")
    # Two values to a long; 0 stands for NULL.
    code = F.coalesce(F.col(value).cast("long") + _HALF, F.lit(0))
    half = F.call_function("shiftleft", code, place.bitwiseAND(1) * 32)
    rows = values.select(F.shiftright(F.col(key).cast("long"), 4).alias(_PACK), place.alias("place"), half.alias("half"))
    packed = rows.repartition(_PACK).groupBy(_PACK).agg(*[
        F.coalesce(F.bit_or(F.when(F.shiftright("place", 1) == i, F.col("half"))), F.lit(0)).alias(f"__v{i}") for i in range(8)])
    path = scratch_dir(spark, "key-values")
    packed.write.parquet(path)
    return spark.read.schema(packed.schema).parquet(path)


def packed_parts(packed: DataFrame) -> list[tuple[int, int, DataFrame]]:
    """Ranges of keys, both ends included, each with its rows of ``packed``, few enough to be sent to every executor."""
    part = F.floor(F.col(_PACK) * 16 / PACKED_KEYS)
    starts = sorted(r[0] * PACKED_KEYS for r in packed.select(part).distinct().collect())
    return [(start, start + PACKED_KEYS - 1, F.broadcast(packed.where(
        F.col(_PACK).between(start // 16, (start + PACKED_KEYS - 1) // 16)))) for start in starts]


def with_packed_value(df: DataFrame, key: str, part: tuple[int, int, DataFrame], name: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` lies in ``part``, with their value as ``name``; ``df`` is not shuffled."""
    first, last, packed = part
    place = F.col(key).bitwiseAND(15).cast("int")
    pair = F.array(*[f"__v{i}" for i in range(8)])[F.shiftright(place, 1)]
    code = F.call_function("shiftrightunsigned", pair, place.bitwiseAND(1) * 32).bitwiseAND(2 * _HALF - 1)
    inside = df.where(F.col(key).between(first, last)).withColumn(_PACK, F.shiftright(F.col(key).cast("long"), 4))
    return inside.join(packed, _PACK).select(*df.columns, F.when(code != 0, code - _HALF).cast("int").alias(name))


def lowest_key(key: str, *values: str) -> Column:
    """The lowest ``key`` of the dimension members equal in ``values``: a number that stands for the values in joins."""
    return F.min(key).over(Window.partitionBy(*values))


def max_key(df: DataFrame, key: str) -> int:
    """The largest key of ``df``, or 0 when it is empty."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
