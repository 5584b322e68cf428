"""Reports of many periods at once: ledger windows waiting for export, and corrections of days already sent.

Both put every landing into the periods its event time lies in and apply the
report's rules within each period, as if each one were ingested by itself.  The
feeds are read once for all periods, however many there are.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.formatting import pipe_line
from mailtrail.functions.literals import date_lit
from mailtrail.operators.activities import accepted_landings
from mailtrail.operators.deliveries import explode_recipients, merge_deliveries
from mailtrail.operators.ledger import mark_exported, ready_windows
from mailtrail.operators.report import REPORT_HEADER, responses_for
from mailtrail.session import computed_once
from mailtrail.sources.feeds import select_activities, select_deliveries
from mailtrail.sources.sinks import path_exists, write_response_files, write_snapshot

ACTION_COLUMNS = ["contact_id", "type", "action_at"]
CORRECTION_COLUMNS = [*schemas.REPORT_COLUMNS, "change", "copies"]


def _forward_recipients(delivery_feed: DataFrame, start, end) -> DataFrame:
    rows = select_deliveries(delivery_feed, start, end, [schemas.FORWARD_TYPE])
    return explode_recipients(rows).filter(F.col("contact_id").isNotNull())


# Windows that the ledger has ready --------------------------------------------------------

def window_responses(feed: DataFrame, delivery_feed: DataFrame, directory: DataFrame, contacts: DataFrame,
                     windows: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The response report of every window, with ``window_from`` and ``window_to`` in front.

    A response that lies in several windows is reported in each of them.
    """
    spark = feed.sparkSession
    bounds = ["window_from", "window_to"]
    days = [(a, b, a + dt.timedelta(days=i)) for a, b in windows for i in range((b - a).days)]
    days = spark.createDataFrame(days, "window_from date, window_to date, _day date")
    start, end = min(a for a, _ in windows), max(b for _, b in windows)

    def in_windows(rows: DataFrame, time_col: str) -> DataFrame:
        return rows.join(days, F.to_date(time_col) == F.col("_day")).drop("_day")

    events = accepted_landings(in_windows(select_activities(feed, start, end), "activity_at"), directory, bounds)
    activities = events.filter(F.col("reason").isNull()).select(
        *bounds, "contact_id", F.col("activity_type").alias("type"), F.col("activity_at").alias("action_at"))
    merged = merge_deliveries(in_windows(_forward_recipients(delivery_feed, start, end), "start"), within=bounds)
    forwards = merged.select(*bounds, "contact_id", F.lit(schemas.FORWARD_TYPE).alias("type"), F.col("start").alias("action_at"))
    return responses_for(activities.unionByName(forwards), contacts)


def export_ready_windows(feed: DataFrame, delivery_feed: DataFrame, directory: DataFrame, contacts: DataFrame,
                         runs: DataFrame, files_path: str, ledger_path: str, as_of,
                         at_once: int = 31) -> tuple[DataFrame, DataFrame]:
    """Export what the ledger has ready until nothing is left; return the rows and the new ledger.

    Each turn asks the ledger as it then stands for its oldest ready windows, at
    most ``at_once`` of them, stamps them as started, writes one headed file per
    window (folder ``export=<from>_<to>``) and stamps them as finished.  A turn that
    breaks off leaves its windows started but not finished, and all later ones
    ready.  With ``at_once=1`` that is a single window, at the price of reading the
    feeds once per window.  If nothing is ready at the start, that is an error.
    """
    spark = feed.sparkSession
    exported, turn = None, 0
    while True:
        ready = ready_windows(runs).filter(F.col("window_from").isNotNull()).orderBy("window_from", "window_to")
        windows = [tuple(w) for w in ready.limit(at_once).collect()]
        if not windows:
            break
        turn += 1
        chosen = spark.createDataFrame(windows, "window_from date, window_to date")

        def stamped(ledger: DataFrame, phase: str) -> DataFrame:
            path = write_snapshot(mark_exported(ledger, chosen, phase, as_of), os.path.join(ledger_path, f"{turn:05d}_{phase}"))
            return spark.read.schema(runs.schema).parquet(path)

        started = stamped(runs, "started")
        rows = computed_once(window_responses(feed, delivery_feed, directory, contacts, windows))
        name = F.concat_ws("_", "window_from", "window_to").alias("export")
        write_response_files(rows.select(name, pipe_line(schemas.REPORT_COLUMNS).alias("line")), chosen.select(name),
                             files_path, REPORT_HEADER, part_col="export")
        runs = stamped(started, "finished")
        exported = rows if exported is None else exported.unionByName(rows)
    if exported is None:
        raise ValueError("no window is ready for export")
    return exported, runs


# Corrections of days already reported -------------------------------------------------------

def response_corrections(feed: DataFrame, delivery_feed: DataFrame, directory: DataFrame, contacts: DataFrame,
                         first_day, last_day, grace_hours: int = 2) -> DataFrame:
    """What landings that came too late change in the daily reports of ``first_day`` to ``last_day``.

    A day's report was made from what had landed ``grace_hours`` after its end.
    Returned is one row per day and report row whose number of copies is no longer
    right: ``change`` is ``add`` or ``withdraw``, ``copies`` says how many.

    An event becomes a fact by its first acceptable landing, so a late landing can
    only add events.  A forward has the start of its last landing, so a late one may
    also withdraw the time reported before.  Only these differences are joined to
    the contacts, not the reports themselves.
    """
    start, after = date_lit(first_day), F.date_add(date_lit(last_day), 1)
    too_late = F.col("landed_at") >= F.date_add("day", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(grace_hours))

    events = select_activities(feed, start, after).withColumn("day", F.to_date("activity_at"))
    added = accepted_landings(events, directory, ["day"]).filter(F.col("reason").isNull() & too_late).select(
        "day", "contact_id", F.col("activity_type").alias("type"), F.col("activity_at").alias("action_at"), F.lit(1).alias("n"))

    # Every landing counts for the report that is due (1), those in time also for the one sent (-1).
    recipients = _forward_recipients(delivery_feed, start, after).withColumn("day", F.to_date("start"))
    reports = F.when(too_late, F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1)))
    merged = merge_deliveries(recipients.withColumn("n", F.explode(reports)), within=["day", "n"])
    forwards = merged.select("day", "contact_id", F.lit(schemas.FORWARD_TYPE).alias("type"), F.col("start").alias("action_at"), "n")

    def differences(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy("day", *keys).agg(F.sum("n").alias("n")).filter(F.col("n") != 0)

    changed = responses_for(differences(added.unionByName(forwards), ACTION_COLUMNS), contacts)
    return differences(changed, schemas.REPORT_COLUMNS).select(
        "day", *schemas.REPORT_COLUMNS, F.when(F.col("n") > 0, "add").otherwise("withdraw").alias("change"),
        F.abs("n").cast("bigint").alias("copies"))


def export_response_corrections(corrections: DataFrame, path: str) -> DataFrame:
    """Write one headed file per day that has corrections (folder ``day=<day>``) and return the rows.

    A rerun replaces the files of its days.  A day that has a file from an earlier
    run but needs no correction any more keeps a file with the header alone.
    """
    spark = corrections.sparkSession
    rows = computed_once(corrections)
    days = rows.select("day")
    if path_exists(spark, path):
        days = days.unionByName(spark.read.text(path).select(F.col("day").cast("date").alias("day")))
    days = computed_once(days.distinct())  # read before the files are replaced
    lines = rows.withColumn("copies", F.col("copies").cast("string"))
    write_response_files(lines.select("day", pipe_line(CORRECTION_COLUMNS).alias("line")), days, path,
                         "|".join(CORRECTION_COLUMNS), part_col="day")
    return rows
