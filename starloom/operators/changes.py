"""Applying a change feed to a master list: latest-wins upserts and type-2 history.

A change record carries the full new state of a member, the instant it took
effect and whether the member was removed then.  Records may be delivered more
than once; a member has at most one distinct change per instant.

Both merges are incremental: they take the current table and a batch of
changes and return the next table, so a stream can apply batch after batch and
a rerun with the same changes leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.defaults import UNKNOWN
from starloom.operators import sequences

DELETED = "is_deleted"


def latest_changes(changes: DataFrame, key: str, ts: str, cols: list[str], deleted: str = DELETED) -> DataFrame:
    """The newest change of every member: one row per ``key``.

    ``max`` of a struct led by the timestamp picks the newest record; it is a
    partial aggregation, so a member with a third of all changes costs no more
    than any other.  Replayed copies are identical and pick the same row.
    """
    newest = F.max(F.struct(F.col(ts), F.col(deleted), *[F.col(c) for c in cols])).alias("__c")
    return changes.groupBy(key).agg(newest).select(key, *[F.col(f"__c.{c}").alias(c) for c in [ts, deleted, *cols]])


def start_state(base: DataFrame, key: str, cols: list[str], ts: str = "updated_at",
                deleted: str = DELETED) -> DataFrame:
    """The master list as a mergeable state: never changed (``ts`` NULL), not deleted."""
    return base.select(key, *cols, F.lit(None).cast("timestamp_ntz").alias(ts), F.lit(False).alias(deleted))


def merge_latest(state: DataFrame, changes: DataFrame, key: str, cols: list[str], ts: str = "updated_at",
                 deleted: str = DELETED) -> DataFrame:
    """Merge a batch of changes into ``state`` (columns ``key, cols, ts, deleted``).

    For every member the newest of its stored state and its changes wins;
    a removal is kept as a tombstone so that an older change arriving later
    cannot bring the member back.  Members without changes keep their row.
    """
    latest = latest_changes(changes, key, ts, cols, deleted)
    cur = state.select(key, F.struct(F.col(ts), F.col(deleted), *[F.col(c) for c in cols]).alias("__old"))
    new = latest.select(key, F.struct(F.col(ts), F.col(deleted), *[F.col(c) for c in cols]).alias("__new"))
    joined = cur.join(new, key, "full_outer")
    old_ts = F.col(f"__old.{ts}")
    new_ts = F.col(f"__new.{ts}")
    take_new = F.col("__new").isNotNull() & (F.col("__old").isNull() | old_ts.isNull() | (new_ts > old_ts))
    winner = F.when(take_new, F.col("__new")).otherwise(F.col("__old"))
    return joined.select(key, winner.alias("__w")).select(
        key, *[F.col(f"__w.{c}").alias(c) for c in cols], F.col(f"__w.{ts}").alias(ts),
        F.col(f"__w.{deleted}").alias(deleted))


def present(state: DataFrame, deleted: str = DELETED) -> DataFrame:
    """Members of a merged state that are not removed."""
    return state.where(~F.col(deleted)).drop(deleted)


# ---------------------------------------------------------------- type-2 history

HISTORY_START = dt.datetime(1900, 1, 1)


def start_history(base: DataFrame, key: str, attributes: dict[str, str], out_key: str,
                  valid_from: dt.datetime = HISTORY_START, default: str = UNKNOWN) -> DataFrame:
    """Version 1 of every member of ``base``, open since ``valid_from``.

    ``attributes`` maps history column -> source column; NULL text is defaulted.
    """
    return base.select(
        F.col(key).alias(out_key),
        F.lit(1).alias("version"),
        *[F.coalesce(F.col(src), F.lit(default)).alias(name) for name, src in attributes.items()],
        F.lit(valid_from.isoformat(sep=" ")).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def rewind_for_late_changes(history: DataFrame, changes: DataFrame, applied: DataFrame, key: str, out_key: str,
                            ts: str = "updated_at",
                            valid_from: dt.datetime = HISTORY_START) -> tuple[DataFrame, DataFrame]:
    """Make room for changes that arrive after newer ones of the same member.

    ``applied`` holds all changes merged before.  Members with a late change
    go back to the version they had at ``valid_from``, if any, and all of
    their changes are to be merged again.  Returns the history and the changes
    to merge into it; replayed changes are not late.
    """
    newest = applied.groupBy(key).agg(F.max(ts).alias("__newest"))
    late = changes.join(newest, key).where(F.col(ts) < F.col("__newest")).join(
        applied.select(key, ts), [key, ts], "left_anti").select(key).distinct()
    late_members = late.withColumnRenamed(key, out_key)
    first = history.join(late_members, out_key, "left_semi").where(
        F.col("valid_from") == F.lit(valid_from.isoformat(sep=" ")).cast("timestamp_ntz"))
    reopened = first.withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).withColumn("is_current", F.lit(True))
    kept = history.join(late_members, out_key, "left_anti").unionByName(reopened)
    return kept, changes.unionByName(applied.join(late, key, "left_semi"))


def merge_history(history: DataFrame, changes: DataFrame, key: str, attributes: dict[str, str], out_key: str,
                  ts: str = "updated_at", deleted: str = DELETED, default: str = UNKNOWN) -> DataFrame:
    """Apply a batch of changes, in time order, to a type-2 history.

    A change whose (defaulted) attributes differ from the open version closes
    it at the change's instant and opens a new version; an equal change does
    nothing.  A removal closes the open version and opens none; a later change
    opens a new one.  Versions of members without changes are untouched, and
    changes not newer than a member's history are skipped, so merging the same
    batch twice changes nothing (for changes that arrive late, see
    :func:`rewind_for_late_changes`).

    Each member's changes are put in time order with the bucketed operators of
    :mod:`starloom.operators.sequences`, so a member with a third of all
    changes is spread over many tasks.
    """
    names = list(attributes)
    events = changes.select(
        F.col(key).alias(out_key), F.col(ts).alias("__ts"), F.col(deleted).alias("__del"),
        *[F.coalesce(F.col(src), F.lit(default)).alias(n) for n, src in attributes.items()],
    ).distinct()
    last = history.groupBy(out_key).agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("__last"))
    events = events.join(last, out_key, "left").where(
        F.col("__last").isNull() | (F.col("__ts") > F.col("__last"))).drop("__last").withColumn("__new", F.lit(True))
    touched = events.select(out_key).distinct()
    hist = history.join(touched, out_key, "left_semi")
    untouched = history.join(touched, out_key, "left_anti")
    # The state each touched member is in before the batch: its open version,
    # or a removal marker when all of its versions are closed.
    open_rows = hist.where(F.col("is_current")).select(
        out_key, F.col("valid_from").alias("__ts"), F.lit(False).alias("__del"), *names,
        F.lit(False).alias("__new"))
    closed = hist.groupBy(out_key).agg(
        F.max("valid_to").alias("__ts"), F.max(F.col("is_current").cast("int")).alias("__open")
    ).where(F.col("__open") == 0).select(
        out_key, "__ts", F.lit(True).alias("__del"), *[F.lit(None).cast("string").alias(n) for n in names],
        F.lit(False).alias("__new"))
    timeline = events.unionByName(open_rows).unionByName(closed).withColumn(
        "__attrs", F.struct(*[F.col(n) for n in names]))
    timeline = sequences.bucketed(timeline, out_key, "__ts")
    with_prev = sequences.neighbour(timeline, out_key, "__ts", ["__del", "__attrs"], "prev", "__p")
    opens = (~F.col("__del") & (F.col("__p__del").isNull() | F.col("__p__del")
                                | (F.col("__p__attrs") != F.col("__attrs"))) & F.col("__new"))
    marked = with_prev.withColumn("__opens", opens)
    numbered = sequences.running_count(marked, out_key, "__ts", "__opens", "__nth")
    bounds = numbered.where(F.col("__opens") | F.col("__del") | ~F.col("__new"))
    bounded = sequences.neighbour(bounds, out_key, "__ts", ["__ts"], "next", "__n")
    versions = bounded.where(~F.col("__del"))
    top = hist.groupBy(out_key).agg(F.max("version").alias("__top"))
    new_versions = versions.where(F.col("__new")).join(top, out_key, "left").withColumn(
        "version", (F.coalesce(F.col("__top"), F.lit(0)) + F.col("__nth")).cast("int"))
    reopened = versions.where(~F.col("__new")).join(
        hist.where(F.col("is_current")).select(out_key, "version"), out_key, "inner")
    touched_versions = new_versions.select(out_key, "version", *names, "__ts", "__n__ts").unionByName(
        reopened.select(out_key, "version", *names, "__ts", "__n__ts"))
    updated = touched_versions.select(
        out_key, "version", *names, F.col("__ts").alias("valid_from"), F.col("__n__ts").alias("valid_to"),
        F.col("__n__ts").isNull().alias("is_current"))
    closed_before = hist.where(~F.col("is_current"))
    return untouched.unionByName(closed_before).unionByName(updated)
