"""Exports by the run ledger, and files that are written again; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from mailtrail import schemas
from mailtrail.operators.ledger import exportable_windows, newest_records
from mailtrail.plans.daily import Workspace, daily_reporting_run
from mailtrail.plans.export import export_response_report
from mailtrail.plans.ingest import (IngestPaths, activity_facts, delivery_facts,
                                    ingest_activity_window)
from mailtrail.sources.sinks import read_response_files
from tests import golden

DAY = dt.date(2024, 1, 15)


def _run(run_id, type_, start, finished=True, message=None, last_event=None):
    feed = "activity" if type_ in schemas.ACTIVITY_TYPES else "delivery"
    at = dt.datetime.combine(start, dt.time()) + dt.timedelta(hours=26)
    return (run_id, feed, type_, start, start + dt.timedelta(days=1), last_event, 1, message, at,
            at, at if finished else None, None, None)


def _ledger(spark, *days):
    return spark.createDataFrame(
        [_run(10 * i + j, t, day) for i, day in enumerate(days)
         for j, t in enumerate(schemas.ALL_FEED_TYPES)], schemas.RUN_LOG)


def test_export_without_dates_takes_the_oldest_ready_window(spark, tmp_path):
    feed, deliveries, directory, messages, _ = golden.frames(spark)
    facts, forwards = activity_facts(feed, directory, messages), delivery_facts(deliveries)
    contacts = spark.createDataFrame(
        [tuple({"contact_id": golden.A}.get(f.name) for f in schemas.CONTACTS.fields)],
        schemas.CONTACTS)
    runs = _ledger(spark, DAY + dt.timedelta(days=1), DAY)
    files, as_of = str(tmp_path / "files"), "2024-01-20 00:00:00"
    for turn, window in enumerate([DAY, DAY + dt.timedelta(days=1)]):
        ledger = str(tmp_path / f"ledger{turn}")
        rows = export_response_report(facts, forwards, contacts, runs, None, None, files, ledger,
                                      as_of)
        assert {r.slice_start for r in rows.collect()} == ({DAY} if window == DAY else set())
        runs = spark.read.schema(schemas.RUN_LOG).parquet(ledger + "/finished")
        left = [r.window_from for r in exportable_windows(runs).collect()]
        assert left == [DAY + dt.timedelta(days=1)][turn:]
    with pytest.raises(ValueError, match="ready"):
        export_response_report(facts, forwards, contacts, runs, None, None, files)
    before = sorted(r.line for r in read_response_files(spark, files).collect())
    export_response_report(facts, forwards, contacts, None, "2024-01-15", "2024-01-16", files)
    assert sorted(r.line for r in read_response_files(spark, files).collect()) == before


def test_daily_run_asks_the_ledger(spark, tmp_path):
    tables = golden.frames(spark)
    ws = Workspace(str(tmp_path / "day"))
    earlier = _ledger(spark, DAY - dt.timedelta(days=1))
    for _ in range(2):  # the second run finds every type finished
        report, _ = daily_reporting_run(spark, *tables, "2024-01-16", ws, history=earlier)
        assert report.count() == len(golden.EXPECTED_REPORT)
        ledger = spark.read.schema(schemas.RUN_LOG).parquet(ws.ledger)
        assert ledger.count() == 6 + 3 * 6  # history; finish and two export stamps per type
        assert newest_records(ledger).select("run_id").distinct().count() == 12
        assert spark.read.parquet(ws.quarantine).count() == 4  # events 6, 8, 9 and 10


def test_repeated_ingest_quarantines_once(spark, tmp_path):
    feed, _, directory, messages, _ = golden.frames(spark)
    paths = IngestPaths(*(str(tmp_path / n) for n in ("facts", "quarantine", "ledger")))
    for _ in range(2):
        ingest_activity_window(feed, directory, messages, paths, "2024-01-15", "2024-01-16")
        rejected = spark.read.parquet(paths.quarantine).collect()
        assert sorted(r.activity_id for r in rejected) == [6, 8, 9, 10]


@pytest.mark.parametrize("state", ["failed", "stopped"])
def test_daily_run_after_an_unfinished_one(spark, tmp_path, state):
    tables = golden.frames(spark)
    ws = Workspace(str(tmp_path / "day"))
    run = _run(1, "open", DAY, finished=False, message="timeout" if state == "failed" else None,
               last_event=golden.ts("2024-01-15 10:00:00"))
    spark.createDataFrame([run], schemas.RUN_LOG).write.parquet(ws.ledger)
    now = golden.ts("2024-01-16 09:00:00")
    if state == "failed":
        with pytest.raises(RuntimeError, match="failed"):
            daily_reporting_run(spark, *tables, now, ws)
        return
    report, _ = daily_reporting_run(spark, *tables, now, ws)
    assert report.count() == len(golden.EXPECTED_REPORT)
    runs = newest_records(spark.read.schema(schemas.RUN_LOG).parquet(ws.ledger)).collect()
    assert all(r.finished_at for r in runs)
    assert {r.total for r in runs if r.type == "open"} == {4}
