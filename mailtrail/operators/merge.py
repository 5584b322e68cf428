"""Keyed merges expressed as one grouped aggregation.

An upsert of ``changes`` into ``target`` is the union of both, grouped by the
key, with one aggregate per column saying how values combine.  Grouping runs
as a partial aggregate before the shuffle and a final one after it, so even a
key holding a large share of the rows is combined where it is read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Policy = str | Callable[[Column, Column], Column]


def _policy_agg(policy: Policy, value: Column, order: Column) -> Column:
    if callable(policy):
        return policy(value, order)
    if policy == "keep":
        return F.min_by(value, order)
    if policy == "overwrite":
        return F.max_by(value, order)
    if policy == "overwrite_present":
        return F.max_by(value, F.when(value.isNotNull(), order))
    if policy == "least":
        return F.min(value)
    if policy == "greatest":
        return F.max(value)
    if policy == "add":
        return F.sum(value)
    raise ValueError(f"unknown merge policy {policy!r}")


def upsert(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
           order_by: Sequence[str], policies: Mapping[str, Policy]) -> DataFrame:
    """Insert new keys and combine existing ones column by column.

    ``order_by`` must give a total order of the change rows (arrival order);
    target rows rank before every change.  Policies: ``keep`` (first value),
    ``overwrite`` (last value, NULL included), ``overwrite_present`` (last
    non-NULL value), ``least``, ``greatest``, ``add``, or a function of
    ``(value, order)`` returning an aggregate column.  Columns without a
    policy keep their first value.
    """
    cols = [c for c in changes.columns if c not in keys and c not in order_by]
    ranked = changes.withColumn("_src", F.lit(1))
    if target is not None:
        t = target.select(*keys, *cols)
        for c in order_by:
            t = t.withColumn(c, F.lit(None).cast(changes.schema[c].dataType))
        ranked = t.withColumn("_src", F.lit(0)).unionByName(ranked)
    order = F.struct(F.col("_src"), *[F.col(c) for c in order_by])
    aggs = [_policy_agg(policies.get(c, "keep"), F.col(c), order).alias(c) for c in cols]
    return ranked.groupBy(*keys).agg(*aggs)
