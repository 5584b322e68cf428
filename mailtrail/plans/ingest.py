"""Ingest of landed feeds into month-partitioned fact tables.

Activity ingest: read the window with a fixed schema, keep the first landing
of each event, label every event with its first disqualifying reason, send
rejected events to a quarantine table with that reason, shape the accepted
ones into facts named with their message, and append them to ``year/month``
partitions skipping events already stored.  The ledger receives one row per
type with the events seen and the last event time.

Delivery ingest: read forward deliveries of the window, expand subscriber
recipients, merge repeated landings into one row per delivery and contact,
and append them the same way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.literals import date_lit, ts_lit
from mailtrail.operators.activities import (accepted_in_time_order, accepted_landings, attach_message_names,
                                            dedupe_activity_feed, to_fact_rows, with_month)
from mailtrail.operators.deliveries import explode_recipients, merge_deliveries
from mailtrail.operators.windows import filter_window
from mailtrail.sources.feeds import check_activity_types, select_activities, select_deliveries
from mailtrail.sources.sinks import months_between_bounds, path_exists, write_monthly


def labeled_activities(feed: DataFrame, directory: DataFrame, start=None, end=None,
                       types: Sequence[str] | None = None) -> DataFrame:
    """One landing of every event of the window, with ``reason`` (NULL = accepted):
    the first acceptable one, else the first."""
    return accepted_landings(select_activities(feed, start, end, types), directory)


def activity_facts(feed: DataFrame, directory: DataFrame, messages: DataFrame,
                   start=None, end=None, types: Sequence[str] | None = None) -> DataFrame:
    """The facts an ingest of ``[start, end)`` stores (all time when unbounded)."""
    labeled = labeled_activities(feed, directory, start, end, types)
    return facts_from_labeled(labeled, messages)


def activity_facts_in_time_order(feed: DataFrame, directory: DataFrame, messages: DataFrame,
                                 start, end, moved: DataFrame) -> DataFrame:
    """The rows of ``activity_facts``, each task with a stretch of time; ``moved``
    as for ``accepted_in_time_order``."""
    named = attach_message_names(select_activities(feed, start, end), messages)
    return to_fact_rows(accepted_in_time_order(named, directory, moved))


def monthly_activity_facts(feed: DataFrame, directory: DataFrame, messages: DataFrame,
                           start, end) -> DataFrame:
    """The facts of ``[start, end)`` as one ingest per calendar month stores them."""
    labeled = accepted_landings(select_activities(feed, start, end), directory,
                                [F.trunc("activity_at", "MM")])
    return facts_from_labeled(labeled, messages)


def facts_from_labeled(labeled: DataFrame, messages: DataFrame) -> DataFrame:
    accepted = labeled.filter(F.col("reason").isNull()).drop("reason")
    return to_fact_rows(attach_message_names(accepted, messages))


def delivery_facts(feed: DataFrame, start=None, end=None,
                   first_recipient_only: bool = False) -> DataFrame:
    """Merged forward deliveries of ``[start, end)``, one row per delivery and contact.

    Unbounded, every landing with a start time is taken (a window never
    matches a missing start)."""
    rows = select_deliveries(feed, start, end, [schemas.FORWARD_TYPE]).filter(
        F.col("start").isNotNull())
    recipients = explode_recipients(rows).filter(F.col("contact_id").isNotNull())
    return with_month(merge_deliveries(recipients, first_recipient_only), "start")


def monthly_delivery_facts(feed: DataFrame, start, end) -> DataFrame:
    """The forward rows of ``[start, end)`` as one ingest per calendar month makes
    them: landings merge within the month of their start."""
    recipients = explode_recipients(select_deliveries(feed, start, end, [schemas.FORWARD_TYPE]))
    months = with_month(recipients.filter(F.col("contact_id").isNotNull()), "start")
    merged = merge_deliveries(months, within=["year", "month"])
    return merged.select(*schemas.DELIVERY_FACTS.fieldNames())


def ledger_rows(stats: DataFrame, window_from, window_to, run_id_base: int,
                as_of, message: str | None = None) -> DataFrame:
    """Run-ledger rows (one per type) from per-type totals and last event times.

    ``run_id`` is ``run_id_base`` plus the type's position in the list of
    known feed types, so ids are reproducible.
    """
    order = F.array_position(F.array(*[F.lit(t) for t in schemas.ALL_FEED_TYPES]), F.col("type"))
    at = ts_lit(as_of)
    null_ts = F.lit(None).cast("timestamp_ntz")
    return stats.select(
        (F.lit(run_id_base) + order).cast("bigint").alias("run_id"), "feed", "type",
        date_lit(window_from).alias("window_from"), date_lit(window_to).alias("window_to"),
        F.col("last_event_at").cast("timestamp_ntz").alias("last_event_at"),
        F.col("total").cast("bigint").alias("total"),
        F.lit(message).cast("string").alias("message"),
        at.alias("started_at"), at.alias("modified_at"), at.alias("finished_at"),
        null_ts.alias("export_started_at"), null_ts.alias("export_finished_at"))


@dataclass
class IngestPaths:
    """Where an ingest writes: facts, quarantined rows and ledger rows."""
    facts: str
    quarantine: str
    ledger: str


def quarantine_events(rejected: DataFrame, path: str, start, end) -> None:
    """Append rejected events of ``[start, end)``, but none that is there already."""
    spark = rejected.sparkSession
    if path_exists(spark, path):
        stored = filter_window(spark.read.schema(rejected.schema).parquet(path), "activity_at",
                               start, end, "half_open")
        stored = stored.select(F.col("activity_id").alias("_id"), F.col("landed_at").alias("_at"))
        rejected = rejected.join(stored, F.col("activity_id").eqNullSafe(F.col("_id"))
                                 & F.col("landed_at").eqNullSafe(F.col("_at")), "left_anti")
    rejected.write.mode("append").parquet(path)


def _window_stats(labeled: DataFrame, types: Sequence[str]) -> DataFrame:
    seen = (labeled.filter(F.col("activity_type").isin(types))
            .groupBy(F.col("activity_type").alias("type"))
            .agg(F.count(F.lit(1)).alias("total"), F.max("activity_at").alias("last_event_at")))
    requested = labeled.sparkSession.createDataFrame([(t,) for t in types], "type string")
    return (requested.join(seen, "type", "left")
            .select(F.lit("activity").alias("feed"), "type",
                    F.coalesce("total", F.lit(0)).alias("total"), "last_event_at"))


def _day_chunks(start, end, days: int) -> list[tuple[dt.datetime, dt.datetime]]:
    lo, hi = _as_datetime(start), _as_datetime(end)
    out = []
    while lo < hi:
        nxt = min(lo + dt.timedelta(days=days), hi)
        out.append((lo, nxt))
        lo = nxt
    return out


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ingest_activity_window(feed: DataFrame, directory: DataFrame, messages: DataFrame,
                           paths: IngestPaths, start, end,
                           types: Sequence[str] | None = None,
                           run_id_base: int = 0, as_of=None,
                           chunk_days: int | None = None,
                           ledger_window: tuple | None = None) -> DataFrame:
    """Ingest activity events of ``[start, end)`` and return the ledger.

    The labeled events of a chunk are persisted for the two writes
    (quarantine, facts); a lost executor's blocks are recomputed from the
    scan.  With ``chunk_days`` the window is taken in chunks in time order, and
    after each chunk one ledger row per type records the progress (events so
    far, last event time) with a heartbeat and no finish time, so a stopped run
    can be resumed from its last event time.  The final rows carry the finish
    time.  Per-chunk figures reach the driver as one row per type.
    ``ledger_window`` names the run's window when this call covers only its
    tail (a resumed run); the finished rows then count the whole window.
    """
    types = check_activity_types(types)
    spark = feed.sparkSession
    chunks = _day_chunks(start, end, chunk_days) if chunk_days else [(start, end)]
    totals = {t: 0 for t in types}
    last: dict[str, dt.datetime | None] = {t: None for t in types}
    for i, (lo, hi) in enumerate(chunks):
        labeled = labeled_activities(feed, directory, lo, hi, types).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = labeled.filter(F.col("reason").isNotNull()).withColumnRenamed(
                "reason", "reject_reason")
            quarantine_events(rejected, paths.quarantine, lo, hi)
            facts = facts_from_labeled(labeled, messages)
            write_monthly(facts, paths.facts, "sent_at", ["activity_id"],
                          months_between_bounds(lo, hi))
            for r in _window_stats(labeled, types).collect():
                totals[r["type"]] += r["total"]
                if r["last_event_at"] is not None:
                    last[r["type"]] = max(filter(None, [last[r["type"]], r["last_event_at"]]))
        finally:
            labeled.unpersist()
        finished = i + 1 == len(chunks)
        w_start, w_end = ledger_window or (start, end)
        if finished and ledger_window:
            whole = dedupe_activity_feed(select_activities(feed, w_start, w_end, types))
            for r in _window_stats(whole, types).collect():
                totals[r["type"]], last[r["type"]] = r["total"], r["last_event_at"]
        stats = spark.createDataFrame(
            [("activity", t, totals[t], last[t]) for t in types],
            "feed string, type string, total bigint, last_event_at timestamp_ntz")
        stamp = as_of or (end if finished else hi)
        rows = ledger_rows(stats, w_start, w_end, run_id_base, stamp)
        if not finished:
            rows = rows.withColumn("finished_at", F.lit(None).cast("timestamp_ntz"))
        rows.write.mode("append").parquet(paths.ledger)
    return spark.read.schema(schemas.RUN_LOG).parquet(paths.ledger)


def ingest_delivery_window(feed: DataFrame, paths: IngestPaths, start, end,
                           run_id_base: int = 0, as_of=None,
                           first_recipient_only: bool = False) -> DataFrame:
    """Ingest forward deliveries of ``[start, end)``; return the ledger rows written."""
    facts = delivery_facts(feed, start, end, first_recipient_only)
    write_monthly(facts, paths.facts, "start", ["delivery_id", "contact_id"],
                  months_between_bounds(start, end))
    rows = select_deliveries(feed, start, end, [schemas.FORWARD_TYPE])
    seen = rows.agg(F.count_distinct("delivery_id").alias("total"),
                    F.max("start").alias("last_event_at"))
    stats = seen.select(F.lit("delivery").alias("feed"),
                        F.lit(schemas.FORWARD_TYPE).alias("type"), "total", "last_event_at")
    ledger_rows(stats, start, end, run_id_base, as_of or end).write.mode("append").parquet(
        paths.ledger)
    return feed.sparkSession.read.parquet(paths.ledger)


def read_facts(spark: SparkSession, path: str, schema) -> DataFrame:
    """A fact table written by the ingest, or an empty one if nothing was written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
