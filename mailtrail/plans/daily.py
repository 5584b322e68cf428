"""The daily run and its set-based backfill.

``daily_reporting_run`` is one day: ingest yesterday's activities and
forwards, enrich contacts first seen in the month's facts, write the day's
response file, and record ledger rows with export stamps.

``backfill_window_range`` gives the result of running the daily job for every
day of a range in order, computed in one pass instead of a driver loop:
because the contact directory is read as given and a stored contact is never
changed by later enrichment, a contact's row is fixed on the first day it
appears in the facts, with ``added_at`` the following midnight.  Each day's
response rows join that frozen table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.formatting import pipe_line
from mailtrail.functions.ids import canonical_contact_id, pack_id, packed_id_key, unpack_id
from mailtrail.functions.literals import date_lit
from mailtrail.operators.contacts import (contact_changes, insert_new_contacts, resolve_contacts,
                                          stored_email_keys, tombstone_unresolved)
from mailtrail.operators.deliveries import explode_recipients
from mailtrail.operators.ledger import classify_runs, mark_exported, newest_records
from mailtrail.operators.merge import upsert
from mailtrail.operators.report import REPORT_HEADER, report_actions, responses_for
from mailtrail.operators.stats import delivery_ingest_stats, ingest_stats_and_moved_events
from mailtrail.plans.enrich import enrich_contacts
from mailtrail.plans.ingest import (IngestPaths, activity_facts_in_time_order, delivery_facts,
                                    ingest_activity_window,
                                    ingest_delivery_window, ledger_rows, read_facts)
from mailtrail.plans.recovery import finish_stopped_runs
from mailtrail.session import computed_once
from mailtrail.sources.feeds import select_deliveries
from mailtrail.sources.sinks import (months_between_bounds, path_exists, write_monthly,
                                     write_response_files, write_snapshot)


@dataclass
class Workspace:
    """Folders a daily run or a backfill writes below one root."""
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def facts(self) -> str:
        return self.path("activity_facts")

    @property
    def deliveries(self) -> str:
        return self.path("delivery_facts")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def ledger(self) -> str:
        return self.path("ledger")

    @property
    def responses(self) -> str:
        return self.path("responses")

    def contacts(self, tag: str) -> str:
        return self.path(f"contacts/{tag}")


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _report_lines(report: DataFrame) -> DataFrame:
    return report.select("slice_start", pipe_line(schemas.REPORT_COLUMNS).alias("line"))


def types_to_ingest(spark: SparkSession, ledger: str, start: dt.date, end: dt.date,
                    as_of: dt.datetime) -> dict[str, str]:
    """Feed types the ledger still wants ingested for ``[start, end)``, with the
    label of ``classify_runs``.  Finished types are left out; a run in progress,
    a failed one or one of a shorter window is an error."""
    requests = spark.createDataFrame(
        [(i, "activity" if t in schemas.ACTIVITY_TYPES else "delivery", t, str(start), str(end),
          as_of) for i, t in enumerate(schemas.ALL_FEED_TYPES)], schemas.RUN_REQUESTS)
    runs = spark.read.schema(schemas.RUN_LOG).parquet(ledger)
    labels = {r["type"]: r["label"] for r in classify_runs(requests, runs, as_of).collect()}
    refused = {t: label for t, label in labels.items()
               if label in ("running", "failed", "range_conflict")}
    if refused:
        raise RuntimeError(f"the ledger does not allow an ingest of {start}: {refused}")
    return {t: label for t, label in labels.items() if label != "completed"}


def daily_reporting_run(spark: SparkSession, feed: DataFrame, delivery_feed: DataFrame,
                        directory: DataFrame, messages: DataFrame, contacts: DataFrame,
                        as_of, ws: Workspace,
                        history: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Run the day before ``as_of``; return its response rows and the new contact
    snapshot's path.  Stages run in order and an exception stops later ones.

    The workspace's ledger is one log over all days.  It is asked first: types
    it has finished for the day are not ingested again, stopped ones are read
    again (the sinks skip what is stored) and finished, and running or failed
    ones stop the job.  A new workspace takes over the runs of ``history`` on
    earlier days, and run ids go on from there.  Forwards are reported from the
    day's own merge.  The export is recorded before the files are written and after."""
    end = _day(as_of)
    start = end - dt.timedelta(days=1)
    midnight = dt.datetime(end.year, end.month, end.day)
    if not path_exists(spark, ws.ledger):
        earlier = (spark.createDataFrame([], schemas.RUN_LOG) if history is None
                   else history.filter(F.col("window_from") < date_lit(start)))
        write_snapshot(earlier, ws.ledger)
    todo = types_to_ingest(spark, ws.ledger, start, end,
                           as_of if isinstance(as_of, dt.datetime) else midnight)
    last_run = spark.read.schema(schemas.RUN_LOG).parquet(ws.ledger).agg(F.max("run_id")).first()[0]
    activity_types = [t for t in schemas.ACTIVITY_TYPES if t in todo]
    if activity_types:
        ingest_activity_window(feed, directory, messages,
                               IngestPaths(ws.facts, ws.quarantine, ws.ledger), start, end,
                               activity_types, run_id_base=last_run or 0, as_of=midnight)
    if schemas.FORWARD_TYPE in todo:
        ingest_delivery_window(delivery_feed, IngestPaths(ws.deliveries, ws.quarantine, ws.ledger),
                               start, end, run_id_base=last_run or 0, as_of=midnight)
    if any(label != "new" for label in todo.values()):
        finish_stopped_runs(spark, ws.ledger, start)
    month = (F.col("year") == start.year) & (F.col("month") == start.month)
    facts = read_facts(spark, ws.facts, schemas.ACTIVITY_FACTS)
    forwards = read_facts(spark, ws.deliveries, schemas.DELIVERY_FACTS)
    run_tag = f"{end.isoformat()}/{uuid.uuid4().hex}"
    snapshot = ws.contacts(run_tag)
    stored = enrich_contacts(facts.filter(month), forwards.filter(month), contacts, directory,
                             midnight, snapshot)
    runs = newest_records(spark.read.schema(schemas.RUN_LOG).parquet(ws.ledger))
    window = spark.createDataFrame([(start, end)], "window_from date, window_to date")
    own = (runs.join(window, ["window_from", "window_to"], "left_semi")
           .filter(F.col("export_finished_at").isNull()))
    started = mark_exported(own, window, "started", midnight)
    write_snapshot(started, ws.path(f"ledger_started/{run_tag}"))
    started = spark.read.schema(schemas.RUN_LOG).parquet(ws.path(f"ledger_started/{run_tag}"))
    started.write.mode("append").parquet(ws.ledger)
    day_forwards = delivery_facts(delivery_feed, start, end)
    report = computed_once(responses_for(report_actions(facts, day_forwards, start, end)
                                         .withColumn("slice_start", date_lit(start)), stored))
    slices = spark.createDataFrame([(start,)], "slice_start date")
    write_response_files(_report_lines(report), slices, ws.responses, REPORT_HEADER)
    stamped = mark_exported(started, window, "finished", midnight)
    write_snapshot(stamped, ws.path(f"ledger_exported/{run_tag}"))
    stamped.write.mode("append").parquet(ws.ledger)
    return report.drop("slice_start"), snapshot


def first_seen_changes(facts: DataFrame, forwards: DataFrame, contacts: DataFrame,
                       directory: DataFrame) -> DataFrame:
    """Contact changes of a replay: every fact contact without a stored email,
    stamped with the midnight after the day it first appears."""
    seen = (facts.select("contact_id", F.to_date("sent_at").alias("day"))
            .unionByName(forwards.select("contact_id", F.to_date("start").alias("day")))
            .filter(F.col("contact_id").isNotNull())
            .groupBy(pack_id(canonical_contact_id("contact_id")).alias("_packed"))
            .agg(F.min("day").alias("day")))
    pending = computed_once(
        seen.withColumn("_ckey", packed_id_key(unpack_id("_packed")))
        .join(stored_email_keys(contacts), "_ckey", "left_anti")
        .select(unpack_id("_packed").alias("contact_id"),
                F.date_add("day", 1).cast("timestamp_ntz").alias("as_of")))
    return contact_changes(resolve_contacts(pending, directory),
                           tombstone_unresolved(pending, directory))


def daily_forward_rows(delivery_feed: DataFrame, start, end) -> DataFrame:
    """Forward rows as the daily runs of ``[start, end)`` report them: landings
    merge within the day their start falls in, so a delivery that moved past
    midnight is reported on both days."""
    rows = select_deliveries(delivery_feed, start, end, [schemas.FORWARD_TYPE])
    recipients = (explode_recipients(rows)
                  .filter(F.col("contact_id").isNotNull() & (F.col("contact_id") != ""))
                  .withColumn("_day", F.to_date("start")))
    per_day = upsert(None, recipients.select("_day", "delivery_id", "contact_id", "start",
                                             "message_id", "status", "type", "landed_at",
                                             "recipient_pos"),
                     ["_day", "delivery_id", "contact_id"], ["landed_at", "recipient_pos"],
                     {"start": "overwrite"})
    return per_day.withColumn("year", F.year("start")).withColumn("month", F.month("start"))


def stored_forward_rows(per_day: DataFrame) -> DataFrame:
    """Daily forward rows as the ingests store them: the first day's row of a
    delivery and contact wins within a month."""
    first = upsert(None, per_day.select("year", "month", "delivery_id", "contact_id", "start",
                                        "message_id", "status", "type", "_day"),
                   ["year", "month", "delivery_id", "contact_id"], ["_day"], {})
    return first.select("delivery_id", "contact_id", "start", "message_id", "status", "type",
                        F.col("year").cast("int").alias("year"),
                        F.col("month").cast("int").alias("month"))


def backfill_window_range(spark: SparkSession, feed: DataFrame, delivery_feed: DataFrame,
                          directory: DataFrame, messages: DataFrame, contacts: DataFrame,
                          first_day, end_day, ws: Workspace, run_id_base: int = 0) -> DataFrame:
    """Every day of ``[first_day, end_day)`` as the daily run would leave it, in one pass.

    Writes the facts, the forward rows, the final contact snapshot, one
    response file per day and ledger rows per day and type (with export
    stamps); returns the response rows with their ``day``.
    """
    start, end = _day(first_day), _day(end_day)
    activity_stats, moved = ingest_stats_and_moved_events(feed, start, end)
    facts = activity_facts_in_time_order(feed, directory, messages, start, end, moved)
    write_monthly(facts, ws.facts, "sent_at", ["activity_id"], months_between_bounds(start, end),
                  in_place=True)
    per_day = computed_once(daily_forward_rows(delivery_feed, start, end))
    write_monthly(stored_forward_rows(per_day), ws.deliveries, "start", ["delivery_id", "contact_id"],
                  months_between_bounds(start, end))
    stored_facts = read_facts(spark, ws.facts, schemas.ACTIVITY_FACTS)
    stored_forwards = read_facts(spark, ws.deliveries, schemas.DELIVERY_FACTS)
    changes = first_seen_changes(stored_facts, stored_forwards, contacts, directory)
    snapshot = ws.contacts("final")
    write_snapshot(insert_new_contacts(contacts, changes), snapshot)
    final = spark.read.schema(schemas.CONTACTS).parquet(snapshot)
    actions = report_actions(stored_facts, per_day, start, end).withColumn(
        "slice_start", F.to_date("action_at"))
    report = computed_once(responses_for(actions, final))
    n_days = (end - start).days
    days = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(n_days)],
                                 "slice_start date")
    id_column, *others = schemas.REPORT_COLUMNS
    lines = report.select("slice_start", pack_id(id_column).alias("_id"), pipe_line(others).alias("_rest"))
    write_response_files(lines, days, ws.responses, REPORT_HEADER,
                         line=F.concat_ws("|", pipe_line([unpack_id("_id")]), "_rest"))
    window_stats = activity_stats.unionByName(delivery_ingest_stats(delivery_feed, start, end))
    day = F.col("day")
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    run_base = F.lit(run_id_base) + F.datediff(day, date_lit(start)) * 10
    ledger = ledger_rows(window_stats, day, F.date_add(day, 1), run_base, next_midnight)
    stamp = F.col("window_to").cast("timestamp_ntz")
    ledger = ledger.withColumn("export_started_at", stamp).withColumn("export_finished_at", stamp)
    write_snapshot(ledger.select(*[f.name for f in schemas.RUN_LOG.fields]), ws.ledger)
    return report.withColumnRenamed("slice_start", "day")
