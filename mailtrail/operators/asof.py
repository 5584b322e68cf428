"""As-of joins: for each row, the latest other row of the same key up to its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, others: DataFrame, key: str, time: str, ties: Sequence[str] = (), name: str = "latest") -> DataFrame:
    """``rows`` with a struct ``name`` of the latest of the ``others`` at or before their ``time``.

    Both have the columns ``key`` and ``time``; among equal times the highest
    ``ties`` win.  The struct is NULL without such a row, or without a key.

    One key may own a large share of all rows, so none is sorted as a whole.
    Within each day of a key the latest row so far is found in time order; for
    what a day doesn't hold, the last row of the days before is carried over,
    which takes one row per key and day.
    """
    first = [time, *ties]
    found = F.struct(*first, *(c for c in others.columns if c not in first))
    day = F.to_date(time).alias("day")
    both = rows.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), day, F.col(time).alias("time"), F.struct(*rows.columns).alias("row")).unionByName(
        others.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), day, F.col(time).alias("time"), found.alias("other")), allowMissingColumns=True)
    so_far = Window.partitionBy("key", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = both.withColumn("same_day", F.max("other").over(so_far)).filter(F.col("row").isNotNull())

    days_before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("key", "day").agg(F.max("other").alias("last"))
               .select("key", "day", F.max("last").over(days_before).alias("carried")).filter(F.col("carried").isNotNull()))
    joined = same_day.join(carried, ["key", "day"], "left").select("row.*", F.coalesce("same_day", "carried").alias(name))
    return joined.unionByName(rows.filter(F.col(key).isNull()), allowMissingColumns=True)
