"""Readers of the landed vendor feeds.

Both readers apply their window and type predicates directly on the scan, so
Catalyst pushes them into Parquet (row groups whose time range lies outside
the window are skipped) and only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.literals import ts_lit
from mailtrail.sources.tables import table_path


def check_activity_types(types: Sequence[str] | None) -> list[str]:
    """The requested activity types; any name outside the five ingest types is an error."""
    types = list(schemas.ACTIVITY_TYPES if types is None else types)
    unknown = sorted(set(types) - set(schemas.ACTIVITY_TYPES))
    if unknown:
        raise ValueError(f"unknown activity types: {unknown}")
    return types


def in_half_open(col: str, start, end):
    """``start <= col < end``; NULL never matches."""
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end))


def select_activities(feed: DataFrame, start=None, end=None,
                      types: Sequence[str] | None = None) -> DataFrame:
    """Activity rows of the chosen types with ``start <= activity_at < end``."""
    types = check_activity_types(types)
    cond = F.col("activity_type").isin(types)
    if start is not None and end is not None:
        cond = cond & in_half_open("activity_at", start, end)
    return feed.filter(cond)


def read_activity_feed(spark: SparkSession, path: str, start=None, end=None,
                       types: Sequence[str] | None = None) -> DataFrame:
    """Landed activity events of ``types`` in ``[start, end)``, repeats kept."""
    types = check_activity_types(types)
    feed = spark.read.schema(schemas.ACTIVITY_FEED).parquet(path)
    return select_activities(feed, start, end, types)


def select_deliveries(feed: DataFrame, start=None, end=None,
                      types: Sequence[str] | None = None) -> DataFrame:
    """Deliveries of ``types`` with ``start`` in ``[start, end)`` and a non-empty id."""
    types = list(types or [schemas.FORWARD_TYPE])
    cond = F.col("type").isin(types) & F.col("delivery_id").isNotNull() & (F.col("delivery_id") != "")
    if start is not None and end is not None:
        cond = cond & in_half_open("start", start, end)
    return feed.filter(cond)


def read_delivery_feed(spark: SparkSession, path: str, start=None, end=None,
                       types: Sequence[str] | None = None) -> DataFrame:
    """Landed deliveries with their nested recipient lists; status is not filtered."""
    feed = spark.read.schema(schemas.DELIVERY_FEED).parquet(path)
    return select_deliveries(feed, start, end, types)


def activity_feed_path(base_dir: str) -> str:
    return table_path(base_dir, "activity_feed")


def delivery_feed_path(base_dir: str) -> str:
    return table_path(base_dir, "delivery_feed")
