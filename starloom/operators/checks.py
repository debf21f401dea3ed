"""Structural and relational checks of a built star.

Parquet enforces no key, NOT NULL or foreign-key rule, so these checks are
the guard: :func:`contract_violations` must return no row before a build is
published.  Every check is one aggregation or anti-join per table and column,
each reading only the columns it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model import ForeignKey, StarModel
from starloom.operators.common import side_by_side
from starloom.operators.common import union_all as _union
from starloom.operators.keys import key_words


def row_counts(tables: dict[str, DataFrame], order: list[str] | None = None) -> DataFrame:
    """One row per table: ``row_count, table_name``."""
    names = order or list(tables)
    return _union(
        [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select("row_count", F.lit(n).alias("table_name"))
         for n in names]
    )


def duplicate_keys(df: DataFrame, key: str | list[str], count_name: str = "count") -> DataFrame:
    """Key values occurring more than once, with their row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def primary_key_violations(tables: dict[str, DataFrame], keys: list[tuple[str, str]]) -> DataFrame:
    """Repeated key values: ``table_name, key_column, key_value, count`` (no row when clean)."""
    return _union(
        [duplicate_keys(tables[t], k).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"),
            F.col(k).cast("decimal(38,0)").cast("string").alias("key_value"), "count")
         for t, k in keys]
    )


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose ``column`` is NULL or has no equal key in ``parent`` (one row, ``orphans``).

    Written as an anti-join: Catalyst does not turn ``LEFT JOIN ... IS NULL``
    into one.
    """
    parents = parent.select(F.col(parent_key).alias(column))
    missing = child.select(column).join(parents, column, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphans"))


def orphan_counts(child: DataFrame, fks: list[ForeignKey], tables: dict[str, DataFrame]) -> DataFrame:
    """``foreign_key, orphans`` for each foreign key of ``child``; zero rows included."""
    return _union(
        [orphan_count(child, fk.column, tables[fk.parent_table], fk.parent_key).select(
            F.lit(fk.column).alias("foreign_key"), "orphans") for fk in fks]
    )


def bridge_integrity(bridge: DataFrame, fact: DataFrame, members: DataFrame, model: StarModel) -> DataFrame:
    """One row: bridge rows missing their member (``orphan_skill``) or their fact (``orphan_job``)."""
    b = model.bridge
    return side_by_side({
        "orphan_skill": orphan_count(bridge, b.member_key, members, b.member_key),
        "orphan_job": orphan_count(bridge, b.fact_key, fact, model.fact.key),
    })


def contract_violations(tables: dict[str, DataFrame], model: StarModel, only: set[str] | None = None) -> DataFrame:
    """Every broken rule: ``rule, table_name, column_name, violations`` with violations > 0.

    Rules: NOT NULL on every column except the declared nullable measures;
    maximum text lengths; unique primary keys (counting rows that share a
    repeated key); a parent member for every foreign key.  With ``only``, the
    rules of those tables alone are checked (e.g. after replacing two tables).
    """
    out = _union([exact for _, exact in _rule_frames(tables, model, only)])
    return out.where(F.col("violations") > 0).select(
        "rule", "table_name", "column_name", F.col("violations").cast("long"))


def _rule_frames(tables: dict[str, DataFrame], model: StarModel, only: set[str] | None) -> list[tuple[DataFrame | None, DataFrame]]:
    """One small DataFrame of broken rules per table's columns, primary key and foreign key.

    Before those that shuffle every key stands a cheaper one, whose ``broken`` is 0 if the rule holds.
    """
    nullable = model.nullable_columns
    lengths: dict[str, list[tuple[str, int]]] = {}
    for t, c, n in model.max_lengths:
        lengths.setdefault(t, []).append((c, n))
    frames = []
    for table in model.table_order:
        if only is not None and table not in only:
            continue
        key = model.primary_keys[table]
        frames.append((None, _column_rules(tables[table], table, nullable.get(table, set()), lengths.get(table, []))))
        frames.append((keys_repeat(tables[table], key), _key_rule(tables[table], table, key)))
    for child, fks in ((model.fact.table, model.fact_foreign_keys), (model.bridge.table, model.bridge_foreign_keys)):
        if only is not None and child not in only:
            continue
        for fk in fks:
            keys = tables[child], fk.column, tables[fk.parent_table], fk.parent_key
            frames.append((keys_missing(*keys), orphan_count(*keys).select(
                F.lit("foreign_key").alias("rule"), F.lit(child).alias("table_name"),
                F.lit(fk.column).alias("column_name"), F.col("orphans").alias("violations"))))
    return frames


def _column_rules(df: DataFrame, table: str, allowed_nulls: set[str], lengths: list[tuple[str, int]]) -> DataFrame:
    """NOT NULL and length violations of one table, by one aggregation that shuffles one row per task."""
    checks = [("not_null", c, F.col(c).isNull()) for c in df.columns if c not in allowed_nulls]
    checks += [("max_length", c, F.length(c) > n) for c, n in lengths]
    totals = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
    stack = ", ".join(f"'{r}', '{c}', CAST(v{i} AS BIGINT)" for i, (r, c, _) in enumerate(checks))
    column_rules = totals.selectExpr(f"stack({len(checks)}, {stack}) as (rule, column_name, violations)")
    return column_rules.select("rule", F.lit(table).alias("table_name"), "column_name", "violations")


def _key_rule(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows that share a repeated primary key, by one shuffle of the key column alone."""
    return duplicate_keys(df.select(key), key).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("primary_key").alias("rule"), F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "violations")


def keys_repeat(df: DataFrame, key: str) -> DataFrame:
    """One row, ``broken``: the number of words of keys in which an integer key occurs twice or is NULL."""
    return key_words(df, key).agg(F.count_if(F.coalesce(F.bit_count("bits"), F.lit(0)) != F.col("rows")).alias("broken"))


def keys_missing(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row, ``broken``: the number of words of keys in which a key of ``child`` is NULL or not in ``parent``."""
    parents = key_words(parent, parent_key).select("word", F.col("bits").alias("known"))
    words = key_words(child, column).join(parents, "word", "left")
    unknown = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long"))))
    return words.agg(F.count_if(F.coalesce(unknown, F.lit(1)) != 0).alias("broken"))


class ContractViolation(RuntimeError):
    """Raised when a build breaks its declared constraints; nothing is published."""


def enforce_contract(tables: dict[str, DataFrame], model: StarModel, only: set[str] | None = None) -> None:
    """Raise :class:`ContractViolation` listing every broken rule, if any.

    The rule queries are small and independent; they are planned and run side
    by side, each returning only its broken rules.  Keys are compared one by
    one only where a look at them as bits finds a fault.
    """
    frames = _rule_frames(tables, model, only)

    def broken_rules(checks: tuple[DataFrame | None, DataFrame]) -> list:
        quick, exact = checks
        if quick is not None and not quick.first().broken:
            return []
        return exact.where(F.col("violations") > 0).collect()

    with ThreadPoolExecutor(max_workers=min(8, len(frames))) as pool:
        broken = [row for rows in pool.map(broken_rules, frames) for row in rows]
    if broken:
        details = "; ".join(f"{r.rule} {r.table_name}.{r.column_name}: {r.violations}" for r in broken)
        raise ContractViolation(f"the warehouse breaks its contract: {details}")


def referential_density(fact: DataFrame, key: str, count_name: str = "job_count") -> DataFrame:
    """Facts per member, largest first; members without facts are absent."""
    return fact.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.desc(count_name), key)


def drill_through(fact: DataFrame, joins: list[tuple[DataFrame, str]], where, cols: list[str]) -> DataFrame:
    """Detail rows of the facts matching ``where``, with attributes of the joined dimensions."""
    out = fact.where(where)
    for dim, key in joins:
        out = out.join(dim, key, "inner")
    return out.select(*cols)


def drill_down(fact: DataFrame, joins: list[tuple[DataFrame, str]], where, by: list[str],
               count_name: str = "job_count") -> DataFrame:
    """The matching facts counted by attributes of the joined dimensions, largest first.

    Facts are counted per dimension key first, so only one row per member
    reaches the join.
    """
    out = fact.where(where)
    keys = [k for _, k in joins]
    out = out.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    for dim, key in joins:
        out = out.join(dim, key, "inner")
    return out.groupBy(*by).agg(F.sum("__n").cast("long").alias(count_name)).orderBy(F.desc(count_name), *by)
