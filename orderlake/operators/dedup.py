"""Deterministic deduplication.

A survivor per key is chosen with one aggregate, ``min(struct(sort keys, row))``, instead
of a window: the aggregate combines map-side before the shuffle, so a key holding a large
share of all rows never arrives whole in one task, and the whole row as the last sort
field makes the choice total and repeatable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort key: ascending or not, NULLs first or last."""

    expr: Column
    ascending: bool = True
    nulls_last: bool = True


def asc(expr: Column | str, nulls_last: bool = True) -> Order:
    return Order(F.col(expr) if isinstance(expr, str) else expr, True, nulls_last)


def desc(expr: Column | str, nulls_last: bool = True) -> Order:
    """Descending order; the expression must be numeric (it is negated)."""
    return Order(F.col(expr) if isinstance(expr, str) else expr, False, nulls_last)


def _sort_fields(order: list[Order]) -> list[Column]:
    fields = []
    for i, o in enumerate(order):
        flag = o.expr.isNull() if o.nulls_last else o.expr.isNotNull()
        value = o.expr if o.ascending else -o.expr
        fields.append(flag.alias(f"_f{i}"))
        fields.append(value.alias(f"_v{i}"))
    return fields


def keep_one(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """One row per key: the first by ``order``, ties broken by the whole row.

    Rows whose keys are NULL are grouped like any other key value.
    """
    cols = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    best = F.min(F.struct(*_sort_fields(order), row.alias("_row"))).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best._row.`{c}`").alias(c) for c in cols]).select(*df.columns)


def keep_one_non_null(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """As :func:`keep_one` for rows whose keys are all non-NULL; other rows pass
    through unchanged, one output row each."""
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = keep_one(df.where(has_key), keys, order)
    return keyed.unionByName(df.where(~has_key))


def keep_last(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """One row per key: the last by the ascending ``order`` (NULL placement honoured),
    ties broken by the whole row.  ``max(struct(...))`` combines map-side."""
    cols = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    ascending = [Order(o.expr, True, o.nulls_last) for o in order]
    best = F.max(F.struct(*_sort_fields(ascending), row.alias("_row"))).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best._row.`{c}`").alias(c) for c in cols]).select(*df.columns)
