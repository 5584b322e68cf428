"""Figures the run ledger records per feed type and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.operators.activities import dedupe_activity_feed, landings_by_event
from mailtrail.session import computed_once
from mailtrail.sources.feeds import in_half_open, select_activities


def ingest_stats_and_moved_events(feed: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """The rows of ``activity_ingest_stats``, and the ids (``activity_id``) of events
    whose landings in ``[start, end)`` differ in time, from one look at the feed."""
    event = Window.partitionBy("activity_id")
    landings = select_activities(feed, start, end).select("activity_id", "activity_type",
                                                          "activity_at", "landed_at")
    events = (landings_by_event(landings)
              .withColumn("_rank", F.row_number().over(event.orderBy("landed_at")))
              .withColumn("moved", F.min("activity_at").over(event) != F.max("activity_at").over(event))
              .filter(F.col("_rank") == 1))
    counts = computed_once(
        events.groupBy(F.col("activity_type").alias("type"), F.to_date("activity_at").alias("day"), "moved",
                       F.when(F.col("moved"), F.col("activity_id")).alias("activity_id"))
        .agg(F.count(F.lit(1)).alias("total"), F.max("activity_at").alias("last_event_at")))
    stats = (counts.groupBy("type", "day")
             .agg(F.sum("total").alias("total"), F.max("last_event_at").alias("last_event_at"))
             .select(F.lit("activity").alias("feed"), "type", "day", "total", "last_event_at"))
    return stats, counts.filter("moved").select("activity_id")


def activity_ingest_stats(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Per activity type and day of ``activity_at``: distinct events seen (valid
    or not) and the last event time.  Repeated landings count once because the
    count is over distinct event ids.  ``[start, end)`` limits the days and is
    applied on the scan."""
    rows = feed.filter(F.col("activity_type").isin(schemas.ACTIVITY_TYPES))
    if start is not None and end is not None:
        rows = rows.filter(in_half_open("activity_at", start, end))
    per_event = (dedupe_activity_feed(rows.select("activity_id", "activity_type", "activity_at",
                                                  "landed_at"))
                 .select(F.col("activity_type").alias("type"), F.col("activity_at").alias("at")))
    return (per_event.groupBy("type", F.to_date("at").alias("day"))
            .agg(F.count(F.lit(1)).alias("total"), F.max("at").alias("last_event_at"))
            .select(F.lit("activity").alias("feed"), "type", "day", "total", "last_event_at"))


def delivery_ingest_stats(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Per day of ``start``: distinct non-empty forward delivery ids and the last
    start; ``[start, end)`` limits the days and is applied on the scan."""
    rows = feed.filter((F.col("type") == schemas.FORWARD_TYPE) & F.col("delivery_id").isNotNull()
                       & (F.col("delivery_id") != "") & F.col("start").isNotNull())
    if start is not None and end is not None:
        rows = rows.filter(in_half_open("start", start, end))
    per_day = (rows.groupBy(F.to_date("start").alias("day"), "delivery_id")
               .agg(F.max("start").alias("_last")))
    return (per_day.groupBy("day")
            .agg(F.count(F.lit(1)).alias("total"), F.max("_last").alias("last_event_at"))
            .select(F.lit("delivery").alias("feed"), F.lit(schemas.FORWARD_TYPE).alias("type"),
                    "day", "total", "last_event_at"))
