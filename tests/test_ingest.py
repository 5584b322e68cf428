"""Chunked ingest records its progress and ends with the same facts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.operators.ledger import run_status_summary

from mailtrail.plans.daily import Workspace
from mailtrail.plans.ingest import IngestPaths, ingest_activity_window
from mailtrail.plans.recovery import (interrupted_run_state, recover_late_events,
                                      resume_activity_ingest)
from mailtrail.sources.tables import Tables


def _facts(spark, ws):
    return sorted(tuple(r) for r in spark.read.parquet(ws.facts).drop("year", "month").collect())


def test_chunked_ingest_records_progress(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    whole, chunked = Workspace(str(tmp_path / "whole")), Workspace(str(tmp_path / "chunked"))
    args = (t.activity_feed, t.contact_directory, t.messages)
    ingest_activity_window(*args, IngestPaths(whole.facts, whole.quarantine, whole.ledger),
                           "2024-02-01", "2024-03-01")
    ledger = ingest_activity_window(*args, IngestPaths(chunked.facts, chunked.quarantine,
                                                       chunked.ledger),
                                    "2024-02-01", "2024-03-01", chunk_days=7,
                                    as_of="2024-03-01 01:00:00")
    assert _facts(spark, whole) == _facts(spark, chunked)
    progress = ledger.filter(F.col("finished_at").isNull())
    assert progress.count() == 4 * 5
    final = ledger.filter(F.col("finished_at").isNotNull()).collect()
    assert len(final) == 5
    whole_ledger = {r.type: (r.total, r.last_event_at)
                    for r in spark.read.parquet(whole.ledger).collect()}
    assert {r.type: (r.total, r.last_event_at) for r in final} == whole_ledger
    state = interrupted_run_state(ledger, "2024-02-01", "2024-03-01 01:00:00")
    assert state["finished"] and not state["failed"]
    assert resume_activity_ingest(*args, IngestPaths(chunked.facts, chunked.quarantine,
                                                     chunked.ledger),
                                  "2024-02-01", "2024-03-01", "2024-03-01 01:00:00") == "done"


CONTACT = "00000000-0000-4000-8000-00000000000a"


@pytest.fixture
def week(spark):
    """Made-up events: one open and one click on each of the first six days of January."""
    days = [dt.datetime(2024, 1, d, 9) for d in range(1, 7)]
    rows = [(10 * at.day + i, at, kind, CONTACT, "m1", "d1", None, at + dt.timedelta(hours=1))
            for at in days for i, kind in enumerate(["open", "click"])]
    return (spark.createDataFrame(rows, schemas.ACTIVITY_FEED),
            spark.createDataFrame([], schemas.CONTACT_DIRECTORY),
            spark.createDataFrame([("m1", "Hello")], schemas.MESSAGES))


def _paths(tmp_path):
    return IngestPaths(*(str(tmp_path / n) for n in ("facts", "quarantine", "ledger")))


def test_restart_never_skips_events(spark, week, tmp_path):
    paths = _paths(tmp_path)
    ingest_activity_window(*week, paths, "2024-01-01", "2024-01-02", ["open"])
    with pytest.raises(RuntimeError, match="only up to 2024-01-02"):
        resume_activity_ingest(*week, paths, "2024-01-01", "2024-01-07", "2024-01-08 00:00:00")
    assert resume_activity_ingest(*week, paths, "2024-01-01", "2024-01-02", "2024-01-08 00:00:00",
                                  run_id_base=100) == "resumed"
    stored = {r.activity_id for r in spark.read.parquet(paths.facts).collect()}
    assert stored == {10, 11}
    assert resume_activity_ingest(*week, paths, "2024-01-01", "2024-01-02",
                                  "2024-01-08 00:00:00") == "done"


def test_restart_refuses_a_failed_run(spark, week, tmp_path):
    paths = _paths(tmp_path)
    ledger = ingest_activity_window(*week, _paths(tmp_path / "x"), "2024-01-01", "2024-01-02")
    ledger.withColumn("message", F.lit("out of disk")).write.parquet(paths.ledger)
    with pytest.raises(RuntimeError, match="failed"):
        resume_activity_ingest(*week, paths, "2024-01-01", "2024-01-02", "2024-01-08 00:00:00")


def test_chunked_ingest_is_one_completed_run(week, tmp_path):
    ledger = ingest_activity_window(*week, _paths(tmp_path), "2024-01-01", "2024-01-07",
                                    ["open"], chunk_days=2)
    found = run_status_summary(ledger, "2024-01-07 01:00:00").collect()
    assert [(r.runs, r.status) for r in found] == [(1, "completed")]


def test_recovering_late_events_twice_counts_them_once(spark, week, tmp_path):
    feed, directory, messages = week
    paths = _paths(tmp_path)
    late = F.col("activity_id") == 21
    ingest_activity_window(feed.filter(~late), directory, messages, paths, "2024-01-02",
                           "2024-01-03", ["open", "click"])
    landed = feed.filter(F.to_date("activity_at") == "2024-01-02").withColumn(
        "landed_at", F.when(late, F.lit("2024-01-05 00:00:00").cast("timestamp_ntz"))
        .otherwise(F.col("landed_at")))
    ledgers = [paths.ledger, str(tmp_path / "once"), str(tmp_path / "twice")]
    found = [{r.activity_id for r in recover_late_events(
        landed, directory, messages, paths.facts, old, new).collect()}
        for old, new in zip(ledgers, ledgers[1:])]
    assert found == [{21}, set()]
    totals = {r.type: r.total for r in spark.read.parquet(ledgers[-1]).collect()}
    assert totals == {"open": 1, "click": 1}
