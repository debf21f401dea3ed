"""The company change-feed jobs against straightforward sequential versions."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest

from starloom.plans import jobs
from tests.conftest import normal_rows

ATTRS = ["name", "link", "link_google", "thumbnail"]


def read(source: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(Path(source) / f"{table}.parquet")


def none(v):
    return None if pd.isna(v) else v


def expected_upsert(source: str) -> list[tuple]:
    companies = read(source, "companies")
    updates = read(source, "company_updates").drop_duplicates()
    state = {int(r.company_id): (*[none(getattr(r, a)) for a in ATTRS], None, False) for r in companies.itertuples()}
    for r in updates.sort_values("updated_at").itertuples():
        state[int(r.company_id)] = (*[none(getattr(r, a)) for a in ATTRS], r.updated_at.to_pydatetime(),
                                    bool(r.is_deleted))
    return [(k, *v[:5]) for k, v in state.items() if not v[5]]


def expected_history(source: str) -> list[tuple]:
    def attrs(r):
        return tuple("Unknown" if pd.isna(getattr(r, a)) else getattr(r, a) for a in ATTRS)

    events: dict[int, list] = {}
    for r in read(source, "companies").itertuples():
        events.setdefault(int(r.company_id), []).append((dt.datetime(1900, 1, 1), False, attrs(r)))
    for r in read(source, "company_updates").drop_duplicates().itertuples():
        events.setdefault(int(r.company_id), []).append((r.updated_at.to_pydatetime(), bool(r.is_deleted), attrs(r)))
    out = []
    for key, evs in events.items():
        versions = []
        open_version = None
        for ts, deleted, values in sorted(evs, key=lambda e: e[0]):
            if deleted:
                if open_version is not None:
                    open_version[4] = ts
                    open_version = None
            elif open_version is None or open_version[2] != values:
                if open_version is not None:
                    open_version[4] = ts
                open_version = [key, len(versions) + 1, values, ts, None]
                versions.append(open_version)
        for k, version, values, start, end in versions:
            out.append((k, version, *values, start, end, end is None))
    return out


def brute_clusters(source: str) -> list[tuple]:
    companies = read(source, "companies")
    parent = {int(i): int(i) for i in companies.company_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first: dict[tuple, int] = {}
    for r in companies.itertuples():
        keys = []
        if not pd.isna(r.name):
            keys.append(("name", " ".join(r.name.split()).upper().lower()))
        if not pd.isna(r.link):
            keys.append(("link", r.link))
        for k in keys:
            if k in first:
                union(first[k], int(r.company_id))
            else:
                first[k] = int(r.company_id)
    groups: dict[int, list[int]] = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return [(i, min(members)) for members in groups.values() if len(members) > 1 for i in members]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_upsert_matches_sequential_apply(spark, request, which):
    source = request.getfixturevalue(which)
    got = jobs.company_upsert(spark, source).collect()
    assert normal_rows(got) == normal_rows(expected_upsert(source))


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_history_matches_sequential_apply(spark, request, which):
    source = request.getfixturevalue(which)
    got = jobs.company_scd2(spark, source).collect()
    assert normal_rows(got) == normal_rows(expected_history(source))
    current = {}
    for r in got:
        current[r.company_key] = current.get(r.company_key, 0) + int(r.is_current)
    assert max(current.values()) <= 1


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_clusters_match_union_find(spark, request, which):
    source = request.getfixturevalue(which)
    got = jobs.company_name_clusters(spark, source).collect()
    assert normal_rows(got) == normal_rows(brute_clusters(source))


def test_upsert_rerun_and_batches(spark, tmp_path):
    """Two batches give the same list as one; a rerun of a batch changes nothing."""
    from starloom.plans import company_feed

    # Made-up company rows and changes for this test.
    companies = spark.createDataFrame(
        [(1, "A", None, None, None), (2, "B", "b.example", None, None), (3, "C", None, None, None)],
        "company_id long, name string, link string, link_google string, thumbnail string")
    schema = ("company_id long, name string, link string, link_google string, thumbnail string, "
              "updated_at timestamp_ntz, is_deleted boolean")
    t = dt.datetime
    first = spark.createDataFrame([
        (1, "A2", None, None, None, t(2023, 1, 1), False),
        (1, "A2", None, None, None, t(2023, 1, 1), False),
        (2, None, None, None, None, t(2023, 1, 2), True),
        (4, "D", None, None, None, t(2023, 1, 3), False),
    ], schema)
    second = spark.createDataFrame([
        (1, "A3", None, None, None, t(2023, 2, 1), False),
        (2, "B-old", None, None, None, t(2022, 12, 1), False),
        (4, "D", None, None, None, t(2023, 3, 1), True),
    ], schema)
    root = str(tmp_path / "companies")
    company_feed.upsert_companies(spark, companies, first, root)
    once = company_feed.upsert_companies(spark, companies, second, root).collect()
    again = company_feed.upsert_companies(spark, companies, second, root).collect()
    assert normal_rows(once) == normal_rows(again)
    names = {r.company_id: r.name for r in once}
    assert names == {1: "A3", 3: "C"}


def test_history_is_the_same_in_any_order_of_arrival(spark, tiny_dir, tmp_path):
    """The newer half first, then the older half, then a replay of both give the history of all changes at once."""
    from starloom.plans import company_feed
    from starloom.sources.tables import read_source

    companies, updates = read_source(spark, tiny_dir, "companies"), read_source(spark, tiny_dir, "company_updates")
    times = sorted(r.updated_at for r in updates.select("updated_at").collect())
    newer = updates.updated_at >= times[len(times) // 2]
    root = str(tmp_path / "history")
    for batch in (updates.where(newer), updates.where(~newer), updates):
        got = company_feed.company_history(spark, companies, batch, root)
    columns = ["company_key", "version", *company_feed.HISTORY_ATTRIBUTES, "valid_from", "valid_to", "is_current"]
    assert normal_rows(got.select(*columns).collect()) == normal_rows(expected_history(tiny_dir))


def test_history_of_a_hot_company_across_buckets(spark):
    """Many changes of one company, cut into several range buckets, give the sequential history."""
    from starloom.operators import changes

    # Made-up company and change records for this test.
    companies = spark.createDataFrame([(1, "N0", None, None, None), (2, "M0", None, None, None)],
                                      "company_id long, name string, link string, link_google string, thumbnail string")
    t0 = dt.datetime(2023, 1, 1)
    feed = []
    for i in range(1, 200):
        name = f"N{i // 3}"
        feed.append((1, name, None, None, None, t0 + dt.timedelta(hours=i), i % 17 == 0))
    feed.append((2, "M1", None, None, None, t0, False))
    feed += feed[:5]
    schema = ("company_id long, name string, link string, link_google string, thumbnail string, "
              "updated_at timestamp_ntz, is_deleted boolean")
    updates = spark.createDataFrame(feed, schema)
    attrs = {"company_name": "name", "company_link": "link", "company_link_google": "link_google",
             "company_thumbnail": "thumbnail"}
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        start = changes.start_history(companies, "company_id", attrs, "company_key")
        once = changes.merge_history(start, updates, "company_id", attrs, "company_key")
        once_rows = once.collect()
        twice = changes.merge_history(spark.createDataFrame(once_rows, once.schema), updates, "company_id", attrs,
                                      "company_key").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = []
    for key, base in ((1, "N0"), (2, "M0")):
        events = [(dt.datetime(1900, 1, 1), False, base)] + sorted(
            {(r[5], r[6], r[1]) for r in feed if r[0] == key})
        versions, current = [], None
        for ts, deleted, name in events:
            if deleted:
                if current is not None:
                    current[4] = ts
                    current = None
            elif current is None or current[2] != name:
                if current is not None:
                    current[4] = ts
                current = [key, len(versions) + 1, name, ts, None]
                versions.append(current)
        expected += [(k, v, n, "Unknown", "Unknown", "Unknown", s, e, e is None) for k, v, n, s, e in versions]
    assert normal_rows(once_rows) == normal_rows(expected)
    assert normal_rows(twice) == normal_rows(expected)
