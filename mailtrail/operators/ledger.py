"""Audit queries over the run ledger.

The ledger has one row per feed type and window.  Each query answers for
every type and window at once and returns a DataFrame; none launches a run.
"Newest" and "latest" choices are ``max_by`` aggregates per group, so no
group is sorted as a whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.literals import date_lit, ts_lit
from mailtrail.functions.timestamps import parse_day
from mailtrail.operators.positions import with_position

STALE_AFTER_SECONDS = 7200
DEFAULT_HIGH_WATER_MARK = "2002-01-01 00:00:00"
RUN_COLUMNS = [f.name for f in schemas.RUN_LOG.fields]


def _types_frame(spark, types: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in types], "type string")


def heartbeat():
    """Last sign of life of a run: ``modified_at``, else ``started_at``."""
    return F.coalesce(F.col("modified_at"), F.col("started_at"))


def is_stale(as_of):
    """No heartbeat, or one more than 7,200 s before ``as_of``."""
    limit = ts_lit(as_of) - F.expr(f"INTERVAL {STALE_AFTER_SECONDS} SECONDS")
    hb = heartbeat()
    return hb.isNull() | (hb < limit)


def last_successful_runs(runs: DataFrame) -> DataFrame:
    """Per type, the exported run without error message with the latest window
    end (NULL ranks lowest), ties to the higher run id."""
    ok = runs.filter(F.col("export_finished_at").isNotNull() & F.col("message").isNull())
    best = F.max_by(F.struct("feed", "run_id", "window_from", "window_to"),
                    F.struct("window_to", "run_id"))
    return (ok.groupBy("type").agg(best.alias("_r"))
            .select(F.col("_r.feed").alias("feed"), "type", F.col("_r.run_id").alias("run_id"),
                    F.col("_r.window_from").alias("window_from"),
                    F.col("_r.window_to").alias("window_to")))


def next_windows(runs: DataFrame, as_of, types: Sequence[str] = schemas.ALL_FEED_TYPES,
                 days: int = 7) -> DataFrame:
    """Per requested type, the next window: from the last successful run's end,
    else the first day of ``as_of``'s month, for ``days`` days."""
    today = date_lit(as_of)
    last = last_successful_runs(runs).select("type", F.col("window_to").alias("_end"))
    frm = F.coalesce(F.col("_end"), F.trunc(today, "MM"))
    return (_types_frame(runs.sparkSession, types).join(last, "type", "left")
            .select("type", frm.alias("window_from"),
                    F.date_add(frm, days).alias("window_to"))
            .withColumn("ends_after_today", F.col("window_to") > today))


def high_water_marks(runs: DataFrame, types: Sequence[str] = schemas.ALL_FEED_TYPES) -> DataFrame:
    """Per type, ``last_event_at`` of the highest run id that recorded one (not
    the latest time), else a fixed default."""
    marks = (runs.filter(F.col("last_event_at").isNotNull())
             .groupBy("type").agg(F.max_by("last_event_at", "run_id").alias("_m")))
    return (_types_frame(runs.sparkSession, types).join(marks, "type", "left")
            .select("type", F.coalesce("_m", ts_lit(DEFAULT_HIGH_WATER_MARK))
                    .alias("last_event_at")))


def newest_records(runs: DataFrame) -> DataFrame:
    """One row per run of a ledger kept as a log: progress, finish and export
    stamps are added as further rows of the same run, and the furthest counts."""
    known = lambda c: F.col(c).isNotNull()
    order = F.struct(known("export_finished_at").alias("a"), known("export_started_at").alias("b"),
                     known("finished_at").alias("c"), F.col("modified_at").alias("d"),
                     F.col("total").alias("e"))
    return (runs.groupBy("run_id", "type", "window_from", "window_to")
            .agg(F.max_by(F.struct(*[F.col(c) for c in RUN_COLUMNS]), order).alias("_r"))
            .select("_r.*"))


def classify_runs(requests: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """Match each requested ingest window to its ledger run and label it.

    The run is the lowest run id of the same type starting on the requested
    day.  Labels, first match: invalid bounds; no run and an empty range
    (invalid); no run (new); the run ends before the requested end
    (range_conflict); failed; completed; a fresh heartbeat (running); stale
    without a last event (dead); stale with a last event at or after the end
    (stale_complete); otherwise resume from the last event time.
    """
    reqs = requests.filter(F.col("feed").isin("activity", "delivery"))
    frm = parse_day("window_from")
    to = F.when(F.col("window_to").isNull(), F.date_add(frm, 7)).otherwise(parse_day("window_to"))
    malformed = frm.isNull() | to.isNull()
    reqs = reqs.select("request_id", "type", frm.alias("window_from"), to.alias("window_to"),
                       malformed.alias("_bad"))
    first_run = (newest_records(runs).groupBy("type", "window_from")
                 .agg(F.min_by(F.struct(*[c for c in RUN_COLUMNS if c not in
                                          ("type", "window_from")]), "run_id").alias("_r")))
    first_run = first_run.select(
        F.col("type").alias("_type"), F.col("window_from").alias("_from"),
        F.col("_r.run_id").alias("run_id"), F.col("_r.window_to").alias("_run_to"),
        F.col("_r.message").alias("message"), F.col("_r.finished_at").alias("finished_at"),
        F.col("_r.modified_at").alias("modified_at"), F.col("_r.started_at").alias("started_at"),
        F.col("_r.last_event_at").alias("last_event_at"))
    cond = ((reqs.type == first_run._type) & (reqs.window_from == first_run._from)
            & ~reqs._bad)
    j = reqs.join(first_run, cond, "left")
    no_run = F.col("run_id").isNull()
    end_midnight = F.col("window_to").cast("timestamp_ntz")
    label = (F.when(F.col("_bad"), "invalid")
             .when(no_run & (F.col("window_from") >= F.col("window_to")), "invalid")
             .when(no_run, "new")
             .when(F.col("_run_to") < F.col("window_to"), "range_conflict")
             .when(F.col("message").isNotNull(), "failed")
             .when(F.col("finished_at").isNotNull(), "completed")
             .when(~is_stale(as_of), "running")
             .when(F.col("last_event_at").isNull(), "dead")
             .when(F.col("last_event_at") >= end_midnight, "stale_complete")
             .otherwise("resume"))
    return j.select(
        "request_id", "type", "window_from", "window_to",
        F.when(~F.col("_bad"), F.col("run_id")).alias("run_id"), label.alias("label"),
        F.when(label == "resume", F.col("last_event_at")).alias("resume_from"))


def incomplete_windows(runs: DataFrame,
                       expected: Sequence[str] = schemas.ALL_FEED_TYPES) -> DataFrame:
    """Windows lacking a ledger row for some expected type, with the missing
    types sorted.  A NULL window end forms its own window."""
    present = runs.select("window_from", "window_to", "type").distinct()
    windows = runs.select("window_from", "window_to").distinct()
    wanted = windows.select("window_from", "window_to",
                            F.explode(F.array(*[F.lit(t) for t in expected])).alias("type"))
    cond = [wanted.window_from.eqNullSafe(present.window_from),
            wanted.window_to.eqNullSafe(present.window_to), wanted.type == present.type]
    missing = wanted.join(present, cond, "left_anti")
    return (missing.groupBy("window_from", "window_to")
            .agg(F.array_sort(F.collect_set("type")).alias("missing")))


def ready_windows(runs: DataFrame,
                  expected: Sequence[str] = schemas.ALL_FEED_TYPES) -> DataFrame:
    """Windows where every expected type has a run with no export started and no error."""
    open_runs = newest_records(runs).filter(
        F.col("window_to").isNotNull() & F.col("export_started_at").isNull()
        & F.col("message").isNull() & F.col("type").isin(list(expected)))
    return (open_runs.groupBy("window_from", "window_to")
            .agg(F.count_distinct("type").alias("_types"))
            .filter(F.col("_types") == len(set(expected)))
            .select("window_from", "window_to"))


def exportable_windows(runs: DataFrame,
                       expected: Sequence[str] = schemas.ALL_FEED_TYPES) -> DataFrame:
    """The ready windows numbered 1, 2, ... oldest first; position 1 is exported next."""
    return (with_position(ready_windows(runs, expected), ["window_from", "window_to"])
            .select("position", "window_from", "window_to"))


def next_export_window(runs: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The oldest ready window, or None when nothing waits for export."""
    oldest = F.min(F.struct("window_from", "window_to")).alias("w")
    window = ready_windows(runs).filter(F.col("window_from").isNotNull()).agg(oldest).first()["w"]
    return tuple(window) if window else None


def mark_exported(runs: DataFrame, windows: DataFrame, phase: str, as_of) -> DataFrame:
    """The ledger with export start (``phase='started'``) or finish
    (``'finished'``) stamped on every row of the given windows."""
    if phase not in ("started", "finished"):
        raise ValueError("phase must be 'started' or 'finished'")
    target = "export_started_at" if phase == "started" else "export_finished_at"
    w = windows.select(F.col("window_from").alias("_wf"), F.col("window_to").alias("_wt"),
                       F.lit(True).alias("_hit")).distinct()
    cond = [runs.window_from.eqNullSafe(w._wf), runs.window_to.eqNullSafe(w._wt)]
    j = runs.join(w, cond, "left")
    return j.select(*[
        F.when(F.col("_hit"), ts_lit(as_of)).otherwise(F.col(c)).alias(c) if c == target
        else F.col(c) for c in RUN_COLUMNS])


def run_status(as_of):
    """State of one run: failed, completed, running (fresh heartbeat) or stalled."""
    return (F.when(F.col("message").isNotNull(), "failed")
            .when(F.col("finished_at").isNotNull(), "completed")
            .when(~is_stale(as_of), "running")
            .otherwise("stalled"))


def run_status_summary(runs: DataFrame, as_of) -> DataFrame:
    """Per type and window start: number of runs, the newest run id, its state,
    whether it was exported, and its feed."""
    runs = newest_records(runs)
    newest = F.max_by(F.struct("feed", "message", "finished_at", "modified_at", "started_at",
                               "export_finished_at"), "run_id")
    g = (runs.groupBy("type", "window_from")
         .agg(F.count(F.lit(1)).cast("bigint").alias("runs"),
              F.max("run_id").alias("latest_run_id"), newest.alias("_n")))
    flat = g.select("type", "window_from", "runs", "latest_run_id",
                    *[F.col(f"_n.{c}").alias(c) for c in
                      ("feed", "message", "finished_at", "modified_at", "started_at",
                       "export_finished_at")])
    return flat.select("feed", "type", "window_from", "runs", "latest_run_id",
                       run_status(as_of).alias("status"),
                       F.col("export_finished_at").isNotNull().alias("exported"))


def ledger_fact_reconciliation(runs: DataFrame, stats: DataFrame) -> DataFrame:
    """Finished daily activity runs (newest per type and day) against the events
    the feed actually holds for that type and day."""
    daily = runs.filter((F.col("feed") == "activity")
                        & F.col("type").isin(schemas.ACTIVITY_TYPES)
                        & F.col("finished_at").isNotNull()
                        & (F.col("window_to") == F.date_add("window_from", 1)))
    newest = (daily.groupBy("type", "window_from")
              .agg(F.max_by(F.struct("run_id", "total"), "run_id").alias("_r"))
              .select("type", F.col("window_from").alias("day"),
                      F.col("_r.run_id").alias("run_id"),
                      F.col("_r.total").alias("ledger_total")))
    feed = stats.select("type", "day", F.col("total").alias("_feed"))
    return (newest.join(feed, ["type", "day"], "left")
            .select("type", "day", "run_id", "ledger_total",
                    F.coalesce("_feed", F.lit(0)).cast("bigint").alias("feed_total"))
            .withColumn("difference", F.col("ledger_total") - F.col("feed_total")))
