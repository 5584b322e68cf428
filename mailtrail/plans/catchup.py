"""Ingest of many windows at once, as the run ledger asks for them.

``catch_up_ingest`` goes through a span of days: it runs what is missing, resumes
what stalled, and leaves finished, running and failed windows alone.
``rerun_failed_windows`` repairs what a restart refuses to touch: it runs every
window again whose last run failed or died.

Both know their windows from the ledger and read each feed once for all of
them, instead of launching one ingest per window.  An event lies in a window by
its type and time; a day and type is the join key, so long spans stay spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.literals import date_lit, ts_lit
from mailtrail.operators.activities import accepted_landings, with_month
from mailtrail.operators.deliveries import explode_recipients, merge_deliveries
from mailtrail.operators.ledger import classify_runs, is_stale, newest_records
from mailtrail.plans.daily import Workspace
from mailtrail.plans.ingest import facts_from_labeled
from mailtrail.session import new_work_dir
from mailtrail.sources.feeds import select_activities, select_deliveries
from mailtrail.sources.sinks import write_monthly



def _in_windows(rows: DataFrame, parts: DataFrame, type_col: str, time_col: str) -> DataFrame:
    """Each row once for every window it lies in, with ``part`` and whether it is in the part to read (``due``)."""
    days = parts.select("part", F.col("type").alias("_type"), "read_from",
                        F.explode(F.sequence("window_from", F.date_sub("window_to", 1))).alias("_day"))
    lies = (F.col(type_col) == F.col("_type")) & (F.to_date(time_col) == F.col("_day"))
    return rows.join(days, lies).select(*rows.columns, "part", (F.col(time_col) >= F.col("read_from")).alias("due"))


def _figures(rows: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """Per window, what was read and what the whole window holds."""
    due = lambda c: F.when(F.col("due"), F.col(c))
    return rows.groupBy("part").agg(
        F.count_distinct(due(id_col)).alias("total"), F.max(due(time_col)).alias("last_event_at"),
        F.count_distinct(id_col).alias("whole_total"), F.max(time_col).alias("whole_last"))


def ingest_windows(feed: DataFrame, delivery_feed: DataFrame, directory: DataFrame, messages: DataFrame,
                   parts: DataFrame, ws: Workspace) -> DataFrame:
    """Store the facts and rejected events of all ``parts`` and return their figures.

    Events stored before, or wanted by several windows, are stored once; ``facts``
    counts what each window gives, stored before or not.
    """
    spark = feed.sparkSession
    folder = new_work_dir(spark, "ingest_windows")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    events = _in_windows(select_activities(feed), parts, "activity_type", "activity_at")
    labeled = written(accepted_landings(events.filter("due"), directory, ["part"]), "events")
    accepted = labeled.filter(F.col("reason").isNull())
    write_monthly(facts_from_labeled(accepted.dropDuplicates(["activity_id"]), messages), ws.facts, "sent_at", ["activity_id"])
    rejected = labeled.filter(F.col("reason").isNotNull()).withColumnRenamed("reason", "reject_reason")
    rejected.drop("part", "due").distinct().write.mode("append").parquet(ws.quarantine)

    landed = select_deliveries(delivery_feed).filter(F.col("start").isNotNull())
    deliveries = _in_windows(landed, parts, "type", "start")
    recipients = _in_windows(explode_recipients(landed).filter(F.col("contact_id").isNotNull()), parts, "type", "start")
    merged = written(merge_deliveries(recipients.filter("due"), within=["part"]), "deliveries")
    write_monthly(with_month(merged.drop("part").dropDuplicates(["delivery_id", "contact_id"]), "start"), ws.deliveries, "start",
                  ["delivery_id", "contact_id"])

    facts = accepted.select("part").unionByName(merged.select("part")).groupBy("part").agg(F.count(F.lit(1)).alias("facts"))
    figures = _figures(events, "activity_id", "activity_at").unionByName(_figures(deliveries, "delivery_id", "start"))
    found = parts.join(figures, "part", "left").join(facts, "part", "left").fillna(0, ["total", "whole_total", "facts"])
    return written(found, "figures")


def _finished_rows(done: DataFrame, as_of) -> DataFrame:
    """Ledger rows of finished runs from columns ``run_id``, ``type``, the window and its figures."""
    at, none = ts_lit(as_of), F.lit(None)
    values = {"feed": F.when(F.col("type") == schemas.FORWARD_TYPE, "delivery").otherwise("activity"), "last_event_at": F.col("whole_last"),
              "total": F.col("whole_total"), "message": none, "started_at": at, "modified_at": at, "finished_at": at,
              "export_started_at": none, "export_finished_at": none}
    return done.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.RUN_LOG.fields])


def _new_run_ids(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds ``new_id``, above all run ids of the ledger; there is one row per window, far fewer than events."""
    highest = runs.agg(F.max("run_id").alias("m")).first()["m"] or 0
    return rows.withColumn("new_id", F.row_number().over(Window.orderBy("part")) + F.lit(highest))


def catch_up_ingest(feed: DataFrame, delivery_feed: DataFrame, directory: DataFrame, messages: DataFrame, runs: DataFrame,
                    first_day, last_day, as_of, ws: Workspace) -> DataFrame:
    """One row per type and day with what the ledger says of it and what was ingested.

    The new ledger rows are added to ``ws.ledger``: one per new run; a resumed run,
    and one that had read everything, get a finished row under their own id.
    """
    spark = feed.sparkSession
    types = F.explode(F.array(*map(F.lit, schemas.ALL_FEED_TYPES))).alias("type")
    days = spark.range(1).select(F.explode(F.sequence(date_lit(first_day), date_lit(last_day))).alias("day")).select("day", types)
    number = F.datediff("day", date_lit("2000-01-01")) * 10 + F.array_position(F.array(*map(F.lit, schemas.ALL_FEED_TYPES)), F.col("type"))
    requests = days.select(number.cast("bigint").alias("request_id"), F.when(F.col("type") == schemas.FORWARD_TYPE, "delivery").otherwise("activity").alias("feed"),
                           "type", F.col("day").cast("string").alias("window_from"), F.date_add("day", 1).cast("string").alias("window_to"))
    path = new_work_dir(spark, "catch_up") + "/labels"
    classify_runs(requests, runs, as_of).write.parquet(path)
    labels = spark.read.parquet(path).withColumnRenamed("request_id", "part").withColumn(
        "read_from", F.when(F.col("label") == "new", F.col("window_from").cast("timestamp_ntz")).otherwise(F.col("resume_from")))
    due = labels.filter(F.col("read_from").isNotNull())
    found = ingest_windows(feed, delivery_feed, directory, messages, due.select("part", "type", "window_from", "window_to", "read_from"), ws)

    is_new = labels.filter(F.col("label") == "new").select("part")
    new = _new_run_ids(found.join(is_new, "part", "left_semi"), runs).withColumnRenamed("new_id", "run_id")
    # Runs that are resumed, or had read everything, keep their own window and start.
    stopped = labels.filter(F.col("label").isin("resume", "stale_complete")).select("part", "run_id").join(
        found.select("part", "whole_total", "whole_last"), "part", "left").drop("part")
    now = {"finished_at": ts_lit(as_of), "modified_at": ts_lit(as_of), "total": F.coalesce("whole_total", "total"),
           "last_event_at": F.coalesce("whole_last", "last_event_at")}
    closed = newest_records(runs).join(stopped, "run_id").select(*[now.get(c, F.col(c)).alias(c) for c in schemas.RUN_LOG.fieldNames()])
    _finished_rows(new, as_of).unionByName(closed).write.mode("append").parquet(ws.ledger)
    return (labels.join(found.select("part", "total", "last_event_at", "facts"), "part", "left").fillna(0, ["total", "facts"])
            .select("type", F.col("window_from").alias("day"), "label", "run_id", "read_from", "total", "last_event_at", "facts"))


def rerun_failed_windows(feed: DataFrame, delivery_feed: DataFrame, directory: DataFrame, messages: DataFrame, runs: DataFrame,
                         as_of, ws: Workspace) -> DataFrame:
    """Run again every window whose last run failed, or died before it saw an event; one row per rerun.

    Each rerun adds a finished row with a higher run id to ``ws.ledger``, so the
    next call finds nothing left to do.
    """
    last = (newest_records(runs).filter(F.col("type").isin(schemas.ALL_FEED_TYPES)).groupBy("type", "window_from")
            .agg(F.max_by(F.struct("run_id", "window_to", "message", "finished_at", "last_event_at", "started_at", "modified_at"), "run_id").alias("r"))
            .select("type", "window_from", "r.*"))
    died = F.col("finished_at").isNull() & F.col("last_event_at").isNull() & is_stale(as_of)
    failed = last.filter(F.col("message").isNotNull() | died).select(
        F.col("run_id").alias("part"), "type", "window_from", F.coalesce("window_to", F.date_add("window_from", 7)).alias("window_to"),
        F.col("window_from").cast("timestamp_ntz").alias("read_from"), F.col("message").alias("error"))
    path = new_work_dir(feed.sparkSession, "rerun_failed") + "/windows"
    failed.write.parquet(path)
    failed = feed.sparkSession.read.parquet(path)
    found = ingest_windows(feed, delivery_feed, directory, messages, failed.drop("error"), ws)
    rerun = _new_run_ids(found, runs).withColumnRenamed("new_id", "run_id")
    _finished_rows(rerun, as_of).write.mode("append").parquet(ws.ledger)
    return found.join(failed.select("part", "error"), "part").select(
        "type", "window_from", "window_to", F.col("part").alias("failed_run_id"), "error", "total", "last_event_at", "facts")
