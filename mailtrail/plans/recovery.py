"""Recovery jobs: resume an interrupted ingest, and add events that landed late.

Both rely on the fact sink skipping events already stored in their month, so
re-reading part of the feed never duplicates a fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.literals import date_lit, ts_lit
from mailtrail.operators.activities import attach_message_names, shape_activity_facts, with_month
from mailtrail.operators.ledger import heartbeat, is_stale, newest_records
from mailtrail.operators.quality import landed_late, late_events
from mailtrail.plans.ingest import IngestPaths, ingest_activity_window, labeled_activities
from mailtrail.session import computed_once
from mailtrail.sources.feeds import check_activity_types
from mailtrail.sources.sinks import not_stored, path_exists, write_monthly, write_snapshot


def facts_with_landing(labeled: DataFrame, messages: DataFrame) -> DataFrame:
    """Accepted facts with ``first_landed_at``, the landing time of their first copy."""
    accepted = (labeled.filter(F.col("reason").isNull()).drop("reason")
                .withColumn("first_landed_at", F.col("landed_at")))
    shaped = shape_activity_facts(attach_message_names(accepted, messages))
    shaped = (shaped.withColumn("delivery_group_id", F.lit(None).cast("string"))
              .withColumn("delivery_group_name", F.lit(None).cast("string")))
    return with_month(shaped, "sent_at")


def interrupted_run_state(runs: DataFrame, start, as_of,
                          types: Sequence[str] = schemas.ACTIVITY_TYPES) -> dict | None:
    """State of the newest activity run of each of the ``types`` for the window starting at
    ``start``, combined: the ``types`` that have a run, the earliest end of their windows,
    whether every type finished, whether any failed,
    whether every unfinished run's heartbeat is stale, and the earliest recorded last event
    time (``no_event`` when some type recorded none).  Progress rows share
    their run's id; within a run the finished row wins, then the latest
    heartbeat."""
    rows = runs.filter((F.col("feed") == "activity") & (F.col("window_from") == date_lit(start))
                       & F.col("type").isin(list(types)))
    order = F.struct(F.col("run_id"), F.col("finished_at").isNotNull().alias("_done"),
                     heartbeat().alias("_hb"))
    newest = (rows.groupBy("type")
              .agg(F.max_by(F.struct("finished_at", "message", "modified_at", "started_at",
                                     "last_event_at", "run_id", "window_to"), order).alias("_r"))
              .select("type", "_r.*"))
    r = newest.agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("type").alias("types"),
        F.min("window_to").alias("window_to"),
        F.bool_and(F.col("finished_at").isNotNull()).alias("finished"),
        F.bool_or(F.col("message").isNotNull()).alias("failed"),
        F.bool_and(F.col("finished_at").isNotNull() | is_stale(as_of)).alias("stale"),
        F.min("last_event_at").alias("last_event_at"),
        F.bool_or(F.col("last_event_at").isNull()).alias("no_event"),
        F.max("run_id").alias("run_id")).first()
    return None if not r["n"] else r.asDict()


def resume_activity_ingest(feed: DataFrame, directory: DataFrame, messages: DataFrame,
                           paths: IngestPaths, start, end, as_of,
                           types: Sequence[str] | None = None, run_id_base: int = 0,
                           chunk_days: int | None = 7) -> str:
    """Finish an activity ingest of ``[start, end)`` that stopped part way.

    The ledger's newest run of each type decides: finished runs need nothing;
    a fresh heartbeat means that one is still running (an error); stale runs
    resume from their recorded last event time (inclusive), or from the
    window start when one recorded none.  Types without a run are ingested
    whole.  A failed run, and one whose window ends earlier than asked for, is an
    error: nothing is skipped or repeated without being asked for.  The resumed
    read overlaps what was written, and the sink skips stored events, so the
    facts end as if the run had never stopped.  The restarted ingest records its
    progress every ``chunk_days``.  Returns what was done: ``done``, ``resumed``
    or ``started``.
    """
    spark = feed.sparkSession
    types = check_activity_types(types)
    state = None
    if path_exists(spark, paths.ledger):
        runs = spark.read.schema(schemas.RUN_LOG).parquet(paths.ledger)
        state = interrupted_run_state(runs, start, as_of, types)
    if state:
        last_day = dt.date.fromisoformat(str(end)[:10])
        if state["failed"]:
            raise RuntimeError(f"run {state['run_id']} failed; run its window again instead")
        if state["window_to"] is not None and state["window_to"] < last_day:
            raise RuntimeError(f"the window was run before, but only up to {state['window_to']}")
        if not state["finished"] and not state["stale"]:
            raise RuntimeError(f"run {state['run_id']} is still running")
    known = [t for t in types if state and t in state["types"]]
    missing = [t for t in types if t not in known]

    def ingest(some: list[str], resume_from) -> None:
        ingest_activity_window(feed, directory, messages, paths, resume_from, end, some,
                               run_id_base=run_id_base, as_of=as_of, chunk_days=chunk_days,
                               ledger_window=(start, end))

    if missing:
        ingest(missing, start)
    if not state:
        return "started"
    if not state["finished"]:
        ingest(known, start if state["no_event"] else state["last_event_at"])
        finish_stopped_runs(spark, paths.ledger, start)
    return "resumed" if missing or not state["finished"] else "done"


def finish_stopped_runs(spark: SparkSession, ledger: str, start) -> None:
    """Give runs of the window that never finished the figures of the run that did."""
    runs = newest_records(spark.read.schema(schemas.RUN_LOG).parquet(ledger)).filter(
        F.col("window_from") == date_lit(start))
    figures = ["last_event_at", "total", "modified_at", "finished_at"]
    done = (runs.filter(F.col("finished_at").isNotNull()).groupBy("type")
            .agg(F.max_by(F.struct(*figures), "run_id").alias("_done")))
    closed = (runs.filter(F.col("finished_at").isNull() & F.col("message").isNull())
              .join(done, "type")
              .select(*[F.col(f"_done.{c}" if c in figures else c).alias(c)
                        for c in schemas.RUN_LOG.fieldNames()]))
    rows = spark.createDataFrame(closed.collect(), schemas.RUN_LOG)  # one row per type
    rows.write.mode("append").parquet(ledger)


def recover_late_events(feed: DataFrame, directory: DataFrame, messages: DataFrame,
                        facts_path: str, ledger_path: str | None, new_ledger_path: str | None,
                        grace_seconds: int = 7200) -> DataFrame:
    """Append accepted events that landed after their day's run had read the
    feed (the next midnight plus ``grace_seconds``); stored facts are left as
    they are.  With a ledger, the totals of the affected daily runs grow by
    the recovered events in a new ledger snapshot.  Returns the recovered events;
    events recovered before are neither counted nor returned again.
    """
    spark = feed.sparkSession
    facts = facts_with_landing(labeled_activities(feed, directory), messages)
    landed = facts.filter(landed_late(grace_seconds))
    recovered = computed_once(not_stored(landed, facts_path, ["activity_id"]))
    late = late_events(recovered, grace_seconds)
    months = [tuple(r) for r in recovered.select("year", "month").distinct().collect()]
    write_monthly(recovered.select(*[f.name for f in schemas.ACTIVITY_FACTS.fields]),
                  facts_path, "sent_at", ["activity_id"], months)
    if ledger_path and new_ledger_path and path_exists(spark, ledger_path):
        runs = spark.read.schema(schemas.RUN_LOG).parquet(ledger_path)
        added = (late.groupBy(F.col("activity_type").alias("_type"), F.col("day").alias("_day"))
                 .agg(F.count(F.lit(1)).alias("_added")))
        newest = (runs.filter((F.col("feed") == "activity")
                              & (F.col("window_to") == F.date_add("window_from", 1)))
                  .groupBy("type", "window_from").agg(F.max("run_id").alias("_rid")))
        target = newest.join(added, (newest.type == added._type)
                             & (newest.window_from == added._day)).select(
                                 "_rid", "_type", "_day", "_added")
        own = ((runs.run_id == target._rid) & (runs.type == target._type)
               & (runs.window_from == target._day))
        updated = (runs.join(target, own, "left")
                   .withColumn("total", F.col("total") + F.coalesce("_added", F.lit(0)))
                   .select(*[f.name for f in schemas.RUN_LOG.fields]))
        write_snapshot(updated, new_ledger_path)
    return late


def stamp_progress(spark, run_id: int, types: Sequence[str], start, end, last_event_at,
                   total: int, heartbeat_at) -> DataFrame:
    """Ledger rows recording an unfinished run's progress."""
    rows = [(run_id + i, "activity", t) for i, t in enumerate(types)]
    df = spark.createDataFrame(rows, "run_id bigint, feed string, type string")
    null_ts = F.lit(None).cast("timestamp_ntz")
    return df.select(
        "run_id", "feed", "type", date_lit(start).alias("window_from"),
        date_lit(end).alias("window_to"), ts_lit(last_event_at).alias("last_event_at"),
        F.lit(total).cast("bigint").alias("total"), F.lit(None).cast("string").alias("message"),
        ts_lit(heartbeat_at).alias("started_at"), ts_lit(heartbeat_at).alias("modified_at"),
        null_ts.alias("finished_at"), null_ts.alias("export_started_at"),
        null_ts.alias("export_finished_at"))
