"""Runnable jobs over a folder of tables.

Every function takes a session and the folder holding ``<table>.parquet``
inputs (``activity_feed``, ``delivery_feed``, ``contact_directory``,
``messages``, ``contacts``, ``contact_updates``, ``run_log``, ``run_requests``), plus keyword
parameters, and returns a DataFrame.  Jobs that write (facts, snapshots,
files) write below a fresh folder under ``spark.checkpoint.dir`` and return
what they wrote, read back.  Parameter defaults are the example dates used
throughout the documentation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.formatting import format_ts
from mailtrail.functions.literals import date_lit
from mailtrail.functions.months import explode_month_slices, resolve_range
from mailtrail.operators import activities as act
from mailtrail.operators import contacts as con
from mailtrail.operators import deliveries as dlv
from mailtrail.operators import extracts as ext
from mailtrail.operators import journeys
from mailtrail.operators import ledger as led
from mailtrail.operators import quality as qa
from mailtrail.operators import reach
from mailtrail.operators import report as rep
from mailtrail.operators import rollups as rol
from mailtrail.operators.people import same_person as find_persons
from mailtrail.operators.stats import activity_ingest_stats, delivery_ingest_stats
from mailtrail.operators.windows import filter_window as _filter_window
from mailtrail.plans import catchup
from mailtrail.plans import daily as dly
from mailtrail.plans import enrich as enr
from mailtrail.plans import export as exp
from mailtrail.plans import ingest as ing
from mailtrail.plans import periods, privacy
from mailtrail.plans import recovery as rec
from mailtrail.session import computed_once, new_work_dir
from mailtrail.sources import feeds
from mailtrail.sources import sinks
from mailtrail.sources.tables import Tables
from mailtrail.streaming import aggregates, bursts, changelog
from mailtrail.streaming import facts as sfacts
from mailtrail.streaming import report as sreport

FULL_SPAN = ("2024-01-01", "2024-04-01")


def _month_bounds(month: str) -> tuple[dt.date, dt.date]:
    start = exp.parse_bound(month)
    return start, exp.resolve_export_range(month, None)[1]


def _facts(t: Tables, start=None, end=None) -> DataFrame:
    return ing.activity_facts(t.activity_feed, t.contact_directory, t.messages, start, end)


def _forwards(t: Tables, start=None, end=None) -> DataFrame:
    return ing.delivery_facts(t.delivery_feed, start, end)


def _sliced_inputs(t: Tables, lo: dt.date, hi: dt.date) -> tuple[DataFrame, DataFrame]:
    """Facts and forward rows as ingests over each month slice of ``[lo, hi)`` make them."""
    return (ing.monthly_activity_facts(t.activity_feed, t.contact_directory, t.messages, lo, hi),
            ing.monthly_delivery_facts(t.delivery_feed, lo, hi))


# Reading and validating landed events ---------------------------------------------------

def read_activity_feed(spark: SparkSession, base_dir: str, start="2024-03-01 00:00:00",
                       end="2024-03-08 00:00:00", types=None) -> DataFrame:
    """Landed activity events of the chosen types in ``[start, end)``."""
    return feeds.read_activity_feed(spark, feeds.activity_feed_path(base_dir), start, end, types)


def read_delivery_feed(spark: SparkSession, base_dir: str, start="2024-01-01",
                       end="2024-04-01", types=None) -> DataFrame:
    """Landed deliveries of the chosen types (default forwards) in ``[start, end)``."""
    return feeds.read_delivery_feed(spark, feeds.delivery_feed_path(base_dir), start, end, types)


def validate_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row with its reject reason; rejected rows go to a quarantine table."""
    rows = act.validate_activities(Tables(spark, base_dir).activity_feed)
    quarantine = new_work_dir(spark, "validate_activities") + "/quarantine"
    rows.filter(F.col("reject_reason").isNotNull()).write.parquet(quarantine)
    return rows


def dedupe_activity_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event id: its first landing."""
    return act.dedupe_activity_feed(Tables(spark, base_dir).activity_feed)


def filter_hard_bounces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed rows, bounces kept only when hard and the contact has an email."""
    t = Tables(spark, base_dir)
    valid = act.validate_activities(t.activity_feed).filter(F.col("reject_reason").isNull())
    return act.filter_hard_bounces(valid.drop("reject_reason"), t.contact_directory)


def attach_message_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row with its message name."""
    t = Tables(spark, base_dir)
    return act.attach_message_names(t.activity_feed, t.messages)


def shape_activity_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid events of the five ingest types as wide fact rows."""
    t = Tables(spark, base_dir)
    rows = act.dedupe_activity_feed(t.activity_feed)
    rows = rows.filter(F.col("activity_type").isin(schemas.ACTIVITY_TYPES)
                       & act.reject_reason().isNull())
    return act.shape_activity_facts(rows)


def write_monthly_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shaped facts appended twice to month partitions, read back: one row each."""
    facts = computed_once(shape_activity_facts(spark, base_dir))
    path = new_work_dir(spark, "write_monthly_facts") + "/facts"
    sinks.write_monthly(facts, path, "sent_at", ["activity_id"])
    sinks.write_monthly(facts, path, "sent_at", ["activity_id"])
    return spark.read.parquet(path).select(*facts.columns, "year", "month")


def reject_reason_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day, type and outcome: distinct events and repeated landings.
    Rejected first landings are written to a quarantine table with their reason."""
    t = Tables(spark, base_dir)
    labeled = act.label_activities(qa.first_landings_with_copies(t.activity_feed),
                                   t.contact_directory)
    quarantine = new_work_dir(spark, "reject_reason_report") + "/quarantine"
    (labeled.filter(F.col("reason").isNotNull()).drop("_rows")
     .withColumnRenamed("reason", "reject_reason").write.parquet(quarantine))
    return qa.reject_reason_report(t.activity_feed, t.contact_directory)


# Ingest ------------------------------------------------------------------------------------

def ingest_activity_window(spark: SparkSession, base_dir: str, start="2024-02-01",
                           end="2024-03-01", types=None) -> DataFrame:
    """Ingest a window of activity events; return the stored facts."""
    t = Tables(spark, base_dir)
    ws = dly.Workspace(new_work_dir(spark, "ingest_activity_window"))
    ing.ingest_activity_window(t.activity_feed, t.contact_directory, t.messages,
                               ing.IngestPaths(ws.facts, ws.quarantine, ws.ledger),
                               start, end, types)
    return ing.read_facts(spark, ws.facts, schemas.ACTIVITY_FACTS)


def ingest_delivery_window(spark: SparkSession, base_dir: str, start="2024-02-01",
                           end="2024-03-01") -> DataFrame:
    """Ingest a window of forward deliveries; return the stored rows."""
    t = Tables(spark, base_dir)
    ws = dly.Workspace(new_work_dir(spark, "ingest_delivery_window"))
    ing.ingest_delivery_window(t.delivery_feed,
                               ing.IngestPaths(ws.deliveries, ws.quarantine, ws.ledger),
                               start, end)
    return ing.read_facts(spark, ws.deliveries, schemas.DELIVERY_FACTS)


def explode_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber recipients of every forward delivery, one row each."""
    rows = feeds.select_deliveries(Tables(spark, base_dir).delivery_feed)
    return dlv.explode_recipients(rows)


def merge_deliveries(spark: SparkSession, base_dir: str,
                     first_recipient_only: bool = False) -> DataFrame:
    """Repeated landings merged into one row per delivery and recipient."""
    return dlv.merge_deliveries(explode_recipients(spark, base_dir), first_recipient_only)


def ingest_stats(spark: SparkSession, base_dir: str, start="2024-01-01",
                 end="2024-04-30") -> DataFrame:
    """Per feed type and day: events seen and the last event time."""
    t = Tables(spark, base_dir)
    return activity_ingest_stats(t.activity_feed, start, end).unionByName(
        delivery_ingest_stats(t.delivery_feed, start, end))


# Contacts ---------------------------------------------------------------------------------

def pivot_contact_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign code, cell code and run-date text of every directory contact."""
    return con.pivot_contact_fields(Tables(spark, base_dir).contact_directory)


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct run-date text of the directory, parsed."""
    return qa.normalize_timestamps(Tables(spark, base_dir).contact_directory)


def normalize_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct contact id text of the feeds, in canonical and binary form."""
    t = Tables(spark, base_dir)
    return qa.normalize_ids(qa.raw_contact_ids(t.activity_feed, t.delivery_feed,
                                               t.contact_directory))


def missing_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact contact ids without a stored email."""
    t = Tables(spark, base_dir)
    return con.missing_contacts(_facts(t), t.contacts)


def pending_contacts(spark: SparkSession, base_dir: str, month="2024-02") -> DataFrame:
    """Contact ids of a month's facts and forwards that the contact table lacks."""
    t = Tables(spark, base_dir)
    start, end = _month_bounds(month)
    return con.pending_contacts(_facts(t, start, end), _forwards(t, start, end), t.contacts)


def resolve_contacts(spark: SparkSession, base_dir: str, month="2024-02") -> DataFrame:
    """Directory email and attributes of the month's pending contacts."""
    t = Tables(spark, base_dir)
    return con.resolve_contacts(pending_contacts(spark, base_dir, month), t.contact_directory)


def tombstone_unresolved(spark: SparkSession, base_dir: str, month="2024-02") -> DataFrame:
    """The month's pending contacts the directory lacks, marked ``NOT FOUND``."""
    t = Tables(spark, base_dir)
    return con.tombstone_unresolved(pending_contacts(spark, base_dir, month),
                                    t.contact_directory)


def merge_contacts(spark: SparkSession, base_dir: str,
                   as_of="2024-03-01 02:00:00") -> DataFrame:
    """Every directory contact merged into the contact table, written as a snapshot."""
    t = Tables(spark, base_dir)
    changes = con.directory_attributes(t.contact_directory).withColumnRenamed(
        "email", "contact_email")
    merged = con.merge_contacts(t.contacts, changes, as_of)
    path = new_work_dir(spark, "merge_contacts") + "/contacts"
    sinks.write_snapshot(merged, path)
    return spark.read.schema(schemas.CONTACTS).parquet(path)


def enrich_contacts(spark: SparkSession, base_dir: str, month="2024-02",
                    as_of="2024-03-01 02:00:00") -> DataFrame:
    """The contact table after enriching a month's pending contacts, as a new snapshot."""
    t = Tables(spark, base_dir)
    start, end = _month_bounds(month)
    path = new_work_dir(spark, "enrich_contacts") + "/contacts"
    return enr.enrich_contacts(_facts(t, start, end), _forwards(t, start, end), t.contacts,
                               t.contact_directory, as_of, path)


def flag_has_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored contact has an email and whether it is resolved."""
    return con.flag_has_email(Tables(spark, base_dir).contacts)


def contact_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and month: fact rows and contacts still unresolved."""
    t = Tables(spark, base_dir)
    return qa.contact_backlog(_facts(t), _forwards(t), t.contacts)


def distinct_contacts_page(spark: SparkSession, base_dir: str, limit: int = 100,
                           offset: int = 200) -> DataFrame:
    """One page of the distinct fact contact ids in ascending order."""
    return qa.distinct_contacts_page(_facts(Tables(spark, base_dir)), limit, offset)


def contact_bounce_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bounce counters brought up to date from the feed, as a new snapshot."""
    t = Tables(spark, base_dir)
    updated = qa.contact_bounce_counters(act.dedupe_activity_feed(t.activity_feed), t.contacts)
    path = new_work_dir(spark, "contact_bounce_counters") + "/contacts"
    sinks.write_snapshot(updated, path)
    return spark.read.schema(schemas.CONTACTS).parquet(path).select(
        "contact_id", "soft_bounce_count", "soft_bounce_last_date", "hard_bounce_count",
        "hard_bounce_last_date")


def suppression_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts not to mail, with the reason and since when."""
    t = Tables(spark, base_dir)
    return qa.suppression_list(_facts(t), t.contacts)


# Report --------------------------------------------------------------------------------

def activity_responses(spark: SparkSession, base_dir: str, start="2024-01-15",
                       end="2024-01-16") -> DataFrame:
    """The window's activity facts as response rows of stored contacts."""
    t = Tables(spark, base_dir)
    return rep.activity_responses(_facts(t, start, end), t.contacts, start, end)


def forward_responses(spark: SparkSession, base_dir: str, start="2024-01-15",
                      end="2024-01-16") -> DataFrame:
    """The window's forward deliveries as ``FR`` rows of stored contacts."""
    t = Tables(spark, base_dir)
    return rep.forward_responses(_forwards(t, start, end), t.contacts, start, end)


def response_report(spark: SparkSession, base_dir: str, start="2024-01-15",
                    end="2024-01-16", clock: str = "24h") -> DataFrame:
    """Every activity and forward response of the window for stored contacts."""
    t = Tables(spark, base_dir)
    return rep.response_report(_facts(t, start, end), _forwards(t, start, end), t.contacts,
                               start, end, clock)


def format_response_lines(spark: SparkSession, base_dir: str, start="2024-01-15",
                          end="2024-01-16", clock: str = "24h") -> DataFrame:
    """The window's report as pipe-delimited lines."""
    return rep.format_response_lines(response_report(spark, base_dir, start, end, clock))


def hard_bounce_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """An ``HB`` row for every stored contact with hard bounces."""
    return rep.hard_bounce_responses(Tables(spark, base_dir).contacts)


def decode_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response code and description of every type found in the feeds."""
    t = Tables(spark, base_dir)
    types = (t.activity_feed.select(F.col("activity_type").alias("type"))
             .unionByName(t.delivery_feed.select("type"))
             .filter(F.col("type").isNotNull()).distinct())
    return rep.decode_types(types)


def split_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month slices of every requested export range."""
    reqs = Tables(spark, base_dir).run_requests.filter(F.col("feed") == "export")
    start, end = resolve_range("window_from", "window_to")
    ranged = reqs.select("request_id", start.alias("_s"), end.alias("_e"))
    return explode_month_slices(ranged, "_s", "_e").select("request_id", "slice_start",
                                                           "slice_end")


def write_response_files(spark: SparkSession, base_dir: str, start="2023-12-20",
                         end="2024-02-10") -> DataFrame:
    """Write one headed file per month slice of a range; read the files back."""
    t = Tables(spark, base_dir)
    lo, hi = exp.resolve_export_range(start, end)
    path = new_work_dir(spark, "write_response_files") + "/responses"
    facts, forwards = _sliced_inputs(t, lo, hi)
    exp.export_response_report(facts, forwards, t.contacts, None, start, end, path)
    return sinks.read_response_files(spark, path)


def export_response_report(spark: SparkSession, base_dir: str, start="2024-01-20",
                           end="2024-03-10", as_of="2024-04-02 06:00:00") -> DataFrame:
    """Month-sliced response files of a range with ledger export stamps; the rows."""
    t = Tables(spark, base_dir)
    lo, hi = exp.resolve_export_range(start, end)
    root = new_work_dir(spark, "export_response_report")
    facts, forwards = _sliced_inputs(t, lo, hi)
    rows = exp.export_response_report(facts, forwards, t.contacts, t.run_log, start, end,
                                      root + "/responses", root + "/ledger", as_of)
    return rows.select("slice_start", *schemas.REPORT_COLUMNS)


def export_activity_extract(spark: SparkSession, base_dir: str, start="2024-02-01 00:00:00",
                            end="2024-02-29 23:59:59") -> DataFrame:
    """Write the quoted 13-column activity extract and read it back."""
    t = Tables(spark, base_dir)
    # A fact's times are its event's time, so the closed window also bounds the scan.
    after = dt.datetime.fromisoformat(end) + dt.timedelta(microseconds=1)
    rows = ext.activity_extract(_facts(t, start, after), t.contacts, start, end)
    path = new_work_dir(spark, "export_activity_extract") + "/extract"
    sinks.write_extract(rows, path)
    return sinks.read_extract(spark, path, ext.ACTIVITY_EXTRACT_COLUMNS)


def export_contact_extract(spark: SparkSession, base_dir: str, start="2022-01-01 00:00:00",
                           end="2023-12-31 23:59:59") -> DataFrame:
    """Write the quoted 11-column contact extract and read it back."""
    rows = ext.contact_extract(Tables(spark, base_dir).contacts, start, end)
    path = new_work_dir(spark, "export_contact_extract") + "/extract"
    sinks.write_extract(rows, path)
    return sinks.read_extract(spark, path, ext.CONTACT_EXTRACT_COLUMNS)


def export_delivery_extract(spark: SparkSession, base_dir: str, start="2024-02-01 00:00:00",
                            end="2024-02-29 23:59:59") -> DataFrame:
    """Write the quoted 6-column forward delivery extract and read it back."""
    rows = ext.delivery_extract(_forwards(Tables(spark, base_dir)), start, end)
    path = new_work_dir(spark, "export_delivery_extract") + "/extract"
    sinks.write_extract(rows, path)
    return sinks.read_extract(spark, path, ext.DELIVERY_EXTRACT_COLUMNS)


def filter_window(spark: SparkSession, base_dir: str, start="2024-02-10 00:00:00",
                  end="2024-02-11 00:00:00") -> DataFrame:
    """Feed rows selected by each of the three window rules, labeled with the rule."""
    feed = Tables(spark, base_dir).activity_feed
    out = None
    for mode in ("half_open", "closed", "any_closed"):
        rows = _filter_window(feed, ["activity_at", "landed_at"], start, end, mode)
        rows = rows.select(F.lit(mode).alias("mode"), *feed.columns)
        out = rows if out is None else out.unionByName(rows)
    return out


# Rollups and summaries -----------------------------------------------------------------

def engagement_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contact, message and delivery engagement over the whole feed."""
    return rol.engagement_rollup(_facts(Tables(spark, base_dir)))


def reporting_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older per contact and message reporting table."""
    t = Tables(spark, base_dir)
    return rol.reporting_rollup(_facts(t), t.contacts, t.messages)


def upsert_activity_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts folded in arrival order with the insert-or-update rules as written."""
    t = Tables(spark, base_dir)
    facts = rec.facts_with_landing(ing.labeled_activities(t.activity_feed,
                                                          t.contact_directory), t.messages)
    return rol.upsert_activity_counters(facts)


def _full_actions(t: Tables) -> DataFrame:
    return rep.report_actions(_facts(t, *FULL_SPAN), _forwards(t, *FULL_SPAN), *FULL_SPAN)


def daily_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily responses and distinct contacts per action code."""
    t = Tables(spark, base_dir)
    return rol.daily_action_counts(_full_actions(t), t.contacts)


def campaign_response_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct contacts per campaign and cell code and action."""
    t = Tables(spark, base_dir)
    return rol.campaign_response_summary(_full_actions(t), t.contacts)


def message_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders, openers, clickers and rates per message."""
    t = Tables(spark, base_dir)
    return rol.message_funnel(_facts(t), t.messages)


def forward_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forwards and recipients per message."""
    t = Tables(spark, base_dir)
    return rol.forward_summary(_forwards(t, *FULL_SPAN), t.messages)


def open_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of send-to-open seconds per message."""
    return rol.open_latency_percentiles(engagement_rollup(spark, base_dir))


def approx_open_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of send-to-open seconds per message."""
    return rol.approx_open_latency_quantiles(engagement_rollup(spark, base_dir))


def approx_daily_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct contacts per day and message."""
    return rol.approx_daily_reach(_facts(Tables(spark, base_dir)))


def approx_campaign_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct openers and clickers per campaign code."""
    return rol.approx_campaign_reach(response_report(spark, base_dir, *FULL_SPAN))


# Run ledger ----------------------------------------------------------------------------

def last_successful_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type, the latest exported run without an error."""
    return led.last_successful_runs(Tables(spark, base_dir).run_log)


def next_windows(spark: SparkSession, base_dir: str, as_of="2024-04-02") -> DataFrame:
    """Per type, the next window to ingest."""
    return led.next_windows(Tables(spark, base_dir).run_log, as_of)


def high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type, the last event time of the newest run that recorded one."""
    return led.high_water_marks(Tables(spark, base_dir).run_log)


def classify_runs(spark: SparkSession, base_dir: str, as_of="2024-04-02 03:00:00") -> DataFrame:
    """Each requested ingest window labeled by the state of its run."""
    t = Tables(spark, base_dir)
    return led.classify_runs(t.run_requests, t.run_log, as_of)


def incomplete_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger windows missing some expected type."""
    return led.incomplete_windows(Tables(spark, base_dir).run_log)


def exportable_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows ready for export, oldest first."""
    return led.exportable_windows(Tables(spark, base_dir).run_log)


def mark_exported(spark: SparkSession, base_dir: str, phase: str = "started",
                  as_of="2024-04-02 06:00:00") -> DataFrame:
    """The ledger with export stamps on every exportable window, as a new snapshot."""
    runs = Tables(spark, base_dir).run_log
    windows = led.exportable_windows(runs)
    path = new_work_dir(spark, "mark_exported") + "/run_log"
    sinks.write_snapshot(led.mark_exported(runs, windows, phase, as_of), path)
    return spark.read.schema(schemas.RUN_LOG).parquet(path)


def run_status_summary(spark: SparkSession, base_dir: str,
                       as_of="2024-04-02 03:00:00") -> DataFrame:
    """Runs per type and window start, with the state of the newest."""
    return led.run_status_summary(Tables(spark, base_dir).run_log, as_of)


def ledger_fact_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished daily runs' totals against the events the feed holds."""
    t = Tables(spark, base_dir)
    return led.ledger_fact_reconciliation(t.run_log, activity_ingest_stats(t.activity_feed))


# Day runs ------------------------------------------------------------------------------

def daily_reporting_run(spark: SparkSession, base_dir: str, as_of="2024-02-15") -> DataFrame:
    """The day before ``as_of``: ingest, enrich, report, files and ledger; the rows."""
    t = Tables(spark, base_dir)
    ws = dly.Workspace(new_work_dir(spark, "daily_reporting_run"))
    report, _ = dly.daily_reporting_run(spark, t.activity_feed, t.delivery_feed,
                                        t.contact_directory, t.messages, t.contacts, as_of, ws,
                                        history=t.run_log)
    return report


def backfill_window_range(spark: SparkSession, base_dir: str, first_day="2024-01-01",
                          end_day="2024-04-01") -> DataFrame:
    """Every day of a range as the daily run leaves it; the rows with their day."""
    t = Tables(spark, base_dir)
    ws = dly.Workspace(new_work_dir(spark, "backfill_window_range"))
    rows = dly.backfill_window_range(spark, t.activity_feed, t.delivery_feed,
                                     t.contact_directory, t.messages, t.contacts,
                                     first_day, end_day, ws)
    return rows.select("day", *schemas.REPORT_COLUMNS)


# Streams -------------------------------------------------------------------------------

def _stream_root(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name)


def stream_activity_facts(spark: SparkSession, base_dir: str, delay="21 days") -> DataFrame:
    """Drain the activity feed through the streaming ingest; return the stored facts."""
    t = Tables(spark, base_dir)
    root = _stream_root(spark, "stream_activity_facts")
    changelog.await_drained(sfacts.stream_activity_facts(
        spark, feeds.activity_feed_path(base_dir), t.contact_directory, t.messages, root, delay))
    return sfacts.streamed_facts(spark, root).drop("delivery_group_id", "delivery_group_name")


def stream_delivery_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the delivery feed through the streaming merge; return the merged rows."""
    root = _stream_root(spark, "stream_delivery_facts")
    changelog.await_drained(sfacts.stream_delivery_facts(
        spark, feeds.delivery_feed_path(base_dir), root))
    path = sfacts.compact_delivery_facts(spark, root)
    return spark.read.schema(schemas.DELIVERY_FACTS).parquet(path)


def _drain_fact_streams(spark: SparkSession, base_dir: str, name: str,
                        delay="21 days") -> str:
    t = Tables(spark, base_dir)
    root = _stream_root(spark, name)
    changelog.await_drained(sfacts.stream_activity_facts(
        spark, feeds.activity_feed_path(base_dir), t.contact_directory, t.messages, root, delay))
    changelog.await_drained(sfacts.stream_delivery_facts(
        spark, feeds.delivery_feed_path(base_dir), root))
    return root


def stream_engagement_daily(spark: SparkSession, base_dir: str, delay="21 days") -> DataFrame:
    """Drain the fact stream into the per-day engagement rollup."""
    t = Tables(spark, base_dir)
    root = _stream_root(spark, "stream_engagement_daily")
    changelog.await_drained(sfacts.stream_activity_facts(
        spark, feeds.activity_feed_path(base_dir), t.contact_directory, t.messages, root, delay))
    changelog.await_drained(aggregates.stream_engagement_daily(spark, root))
    return aggregates.engagement_daily_state(spark, root)


def stream_ingest_stats(spark: SparkSession, base_dir: str, start="2024-01-01",
                        end="2024-04-30", delay="21 days") -> DataFrame:
    """Drain the activity feed into per type and day ingest figures."""
    root = _stream_root(spark, "stream_ingest_stats")
    changelog.await_drained(aggregates.stream_ingest_stats(
        spark, feeds.activity_feed_path(base_dir), root, delay))
    state = aggregates.ingest_stats_state(spark, root)
    return state.filter((F.col("day") >= date_lit(start)) & (F.col("day") < date_lit(end)))


def stream_pending_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain both fact streams into the contacts awaiting a directory lookup."""
    root = _drain_fact_streams(spark, base_dir, "stream_pending_contacts")
    changelog.await_drained(aggregates.stream_pending_contacts(
        spark, root, Tables(spark, base_dir).contacts))
    return aggregates.pending_contacts_state(spark, root)


def stream_response_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain both fact streams through the streaming response report; the rows emitted."""
    root = _drain_fact_streams(spark, base_dir, "stream_response_report")
    changelog.await_drained(sreport.stream_response_report(
        spark, root, Tables(spark, base_dir).contacts))
    return sreport.streamed_response_rows(spark, root)


# Further analytics ---------------------------------------------------------------------

def contact_domain_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounces and opt-outs per email domain of the stored contacts."""
    t = Tables(spark, base_dir)
    return rol.contact_domain_health(t.contacts, _facts(t),
                                     act.dedupe_activity_feed(t.activity_feed))


def message_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sends, opens, clicks and contacts per message and day."""
    return rol.message_daily_activity(_facts(Tables(spark, base_dir)))


def campaign_attribution_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored contacts whose frozen campaign or cell code the directory has since changed."""
    t = Tables(spark, base_dir)
    return con.campaign_attribution_drift(t.contacts, t.contact_directory)


def opt_out_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of send-to-opt-out seconds per message."""
    return rol.opt_out_latency(engagement_rollup(spark, base_dir))


SUPPRESSION_EXTRACT_COLUMNS = ["contact_id", "reason", "since"]


def suppression_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the suppression list as a quoted extract for the sending platform; read it back."""
    rows = suppression_list(spark, base_dir).select(
        "contact_id", "reason", format_ts("since").alias("since"))
    path = new_work_dir(spark, "suppression_extract") + "/extract"
    sinks.write_extract(rows, path)
    return sinks.read_extract(spark, path, SUPPRESSION_EXTRACT_COLUMNS)


# What contacts did over time -------------------------------------------------------------

def _stored_facts(t: Tables, job: str) -> DataFrame:
    """All facts written once, for jobs that read them several times."""
    path = new_work_dir(t.spark, job) + "/facts"
    _facts(t).write.parquet(path)
    return t.spark.read.parquet(path)


def opt_out_trigger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last message each contact was sent before it opted out."""
    return journeys.opt_out_triggers(_stored_facts(Tables(spark, base_dir), "opt_out_trigger"))


def same_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts that are one person, by email addresses or customer numbers they ever shared."""
    t = Tables(spark, base_dir)
    return find_persons(t.contacts, t.contact_updates)


def contact_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opens and clicks of each contact in sessions, separated by pauses of 30 minutes."""
    return journeys.contact_sessions(_facts(Tables(spark, base_dir)))


def message_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opt-outs within seven days of a mail that the contact had opened and clicked."""
    return journeys.message_paths(_stored_facts(Tables(spark, base_dir), "message_paths"))


def contact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact with the campaign and cell of its contact at that time."""
    t = Tables(spark, base_dir)
    return journeys.contact_history(_facts(t), t.contact_updates)


def response_cube(spark: SparkSession, base_dir: str, start=FULL_SPAN[0], end=FULL_SPAN[1]) -> DataFrame:
    """Responses by campaign, cell, action and month with all subtotals."""
    return reach.response_cube(response_report(spark, base_dir, start, end))


def most_active_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts with an outsized share of all clicks, such as link scanners."""
    return reach.most_active_contacts(_facts(Tables(spark, base_dir)))


def _export_ranges(t: Tables) -> DataFrame:
    start, end = resolve_range("window_from", "window_to")
    return t.run_requests.filter(F.col("feed") == "export").select(
        "request_id", start.alias("range_from"), end.alias("range_to")).filter("range_from < range_to")


def exact_reach_of_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct contacts and responders of every requested export range, from stored daily state."""
    t = Tables(spark, base_dir)
    path = new_work_dir(spark, "exact_reach_of_any_period") + "/daily"
    reach.write_daily_reach(_facts(t), path)
    return reach.reach_of_ranges(_export_ranges(t), spark.read.parquet(path))


def reach_of_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct contacts and responders of every requested export range, from daily sketches."""
    t = Tables(spark, base_dir)
    path = new_work_dir(spark, "reach_of_any_period") + "/daily"
    reach.write_daily_sketches(_facts(t), path)
    return reach.approx_reach_of_ranges(_export_ranges(t), spark.read.parquet(path))


def bounce_burst_stream(spark: SparkSession, base_dir: str, delay="21 days") -> DataFrame:
    """Drain the activity feed into hours in which a domain's bounces suddenly rose."""
    root = _stream_root(spark, "bounce_burst_stream")
    changelog.await_drained(bursts.stream_bounce_counts(
        spark, feeds.activity_feed_path(base_dir), Tables(spark, base_dir).contact_directory, root, delay))
    return bursts.bounce_bursts(spark, root)


def conversion_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversion with the last click of the same contact before it."""
    t = Tables(spark, base_dir)
    return journeys.conversion_attribution(act.dedupe_activity_feed(t.activity_feed), _facts(t))


def unresponsive_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts that no longer react, and how many mails each was sent since."""
    return journeys.unresponsive_contacts(_stored_facts(Tables(spark, base_dir), "unresponsive_contacts"))


def engagement_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of contacts by the week they were first mailed."""
    return journeys.engagement_cohorts(_stored_facts(Tables(spark, base_dir), "engagement_cohorts"))


def cell_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open rates of the test cells of each campaign, compared with its other cells."""
    t = Tables(spark, base_dir)
    return journeys.cell_comparison(_stored_facts(t, "cell_comparison"), t.contact_updates)


def delivery_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries whose status and events contradict each other."""
    t = Tables(spark, base_dir)
    return qa.delivery_event_audit(t.delivery_feed, act.dedupe_activity_feed(t.activity_feed))


# Repairing the ledger's gaps --------------------------------------------------------------

def _ledger_workspace(t: Tables, job: str) -> dly.Workspace:
    """A workspace whose ledger starts as ``run_log``."""
    ws = dly.Workspace(new_work_dir(t.spark, job))
    t.run_log.write.parquet(ws.ledger)
    return ws


def catch_up_ingest(spark: SparkSession, base_dir: str, first_day="2024-01-01", last_day="2024-04-01",
                    as_of="2024-04-02 03:00:00") -> DataFrame:
    """Ingest what the ledger lacks of a span of days, and say what it says of every day and type."""
    t = Tables(spark, base_dir)
    return catchup.catch_up_ingest(t.activity_feed, t.delivery_feed, t.contact_directory, t.messages, t.run_log,
                                   first_day, last_day, as_of, _ledger_workspace(t, "catch_up_ingest"))


def rerun_failed_windows(spark: SparkSession, base_dir: str, as_of="2024-04-02 03:00:00") -> DataFrame:
    """Run again every ingest window whose last run failed or died."""
    t = Tables(spark, base_dir)
    return catchup.rerun_failed_windows(t.activity_feed, t.delivery_feed, t.contact_directory, t.messages, t.run_log,
                                        as_of, _ledger_workspace(t, "rerun_failed_windows"))


# Exports that the ledger or late landings ask for -------------------------------------------

def export_ready_windows(spark: SparkSession, base_dir: str, as_of="2024-04-02 06:00:00") -> DataFrame:
    """Export every window that the ledger has ready, oldest first; the rows with their window."""
    t = Tables(spark, base_dir)
    root = new_work_dir(spark, "export_ready_windows")
    rows, _ = periods.export_ready_windows(t.activity_feed, t.delivery_feed, t.contact_directory, t.contacts, t.run_log,
                                           root + "/responses", root + "/ledger", as_of)
    return rows


def export_response_corrections(spark: SparkSession, base_dir: str, first_day="2024-01-01", last_day="2024-03-31",
                                grace_hours: int = 2) -> DataFrame:
    """Write what late landings add to or withdraw from the daily reports already sent; the rows."""
    t = Tables(spark, base_dir)
    rows = periods.response_corrections(t.activity_feed, t.delivery_feed, t.contact_directory, t.contacts,
                                        first_day, last_day, grace_hours)
    return periods.export_response_corrections(rows, new_work_dir(spark, "export_response_corrections") + "/corrections")


# What is stored about a contact -------------------------------------------------------------

def _ingested(t: Tables, job: str, start="2024-01-01", end="2024-05-01") -> dly.Workspace:
    """A workspace holding the facts, forwards and rejected events of ``[start, end)``."""
    ws = dly.Workspace(new_work_dir(t.spark, job))
    ing.ingest_activity_window(t.activity_feed, t.contact_directory, t.messages,
                               ing.IngestPaths(ws.facts, ws.quarantine, ws.ledger), start, end)
    ing.ingest_delivery_window(t.delivery_feed, ing.IngestPaths(ws.deliveries, ws.quarantine, ws.ledger), start, end)
    return ws


def contact_data_request(spark: SparkSession, base_dir: str, status="unconfirmed") -> DataFrame:
    """Everything stored about the contacts of a status, written as one file per contact; the records."""
    t = Tables(spark, base_dir)
    ws = _ingested(t, "contact_data_request")
    tables = {"activities": (ing.read_facts(spark, ws.facts, schemas.ACTIVITY_FACTS), "sent_at"),
              "deliveries": (ing.read_facts(spark, ws.deliveries, schemas.DELIVERY_FACTS), "start"),
              "contacts": (t.contacts, "added_at")}
    records = privacy.contact_records(tables, t.contacts.filter(F.col("status") == status))
    return privacy.write_contact_records(records, ws.path("requests"))


def erase_contacts(spark: SparkSession, base_dir: str, status="unsub") -> DataFrame:
    """Write the stored tables without the contacts of a status; rows removed and kept per month."""
    t = Tables(spark, base_dir)
    ws = _ingested(t, "erase_contacts")
    tables = {"activities": ing.read_facts(spark, ws.facts, schemas.ACTIVITY_FACTS),
              "deliveries": ing.read_facts(spark, ws.deliveries, schemas.DELIVERY_FACTS),
              "contacts": t.contacts, "quarantine": spark.read.parquet(ws.quarantine)}
    counts = privacy.erase_contacts(tables, t.contacts.filter(F.col("status") == status), ws.path("erased"))
    return counts.filter(F.col("table_name") != "quarantine")
