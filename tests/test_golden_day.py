"""The hand-worked day through the daily run and its parts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.operators.deliveries import explode_recipients, merge_deliveries
from mailtrail.operators.report import format_response_lines, response_report
from mailtrail.plans.daily import Workspace, daily_reporting_run
from mailtrail.plans.enrich import enriched_contacts
from mailtrail.plans.ingest import activity_facts, delivery_facts
from mailtrail.sources.sinks import read_response_files
from tests import golden


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_run_report(spark, tmp_path):
    feed, deliveries, directory, messages, contacts = golden.frames(spark)
    ws = Workspace(str(tmp_path / "day"))
    report, snapshot = daily_reporting_run(spark, feed, deliveries, directory, messages,
                                           contacts, "2024-01-16", ws)
    assert _rows(report) == Counter(golden.EXPECTED_REPORT)

    stored = spark.read.parquet(snapshot)
    assert stored.count() == 3
    tomb = stored.filter(F.col("contact_id") == golden.C).first()
    assert tomb.contact_email == "NOT FOUND" and tomb.campaign_cd is None
    assert tomb.added_at.isoformat() == "2024-01-16T00:00:00" and tomb.valid == "Y"

    files = read_response_files(spark, ws.responses).collect()
    header = "|".join(schemas.REPORT_COLUMNS)
    assert [r.line for r in files].count(header) == 1
    assert len(files) == 1 + len(golden.EXPECTED_REPORT)

    ledger = spark.read.parquet(ws.path("ledger_exported/2024-01-16/*"))
    by_type = {r.type: r for r in ledger.collect()}
    assert set(by_type) == set(schemas.ALL_FEED_TYPES)
    assert by_type["open"].total == 4 and by_type["forwardtoafriend"].total == 1
    assert all(r.export_finished_at is not None for r in by_type.values())


def test_rerun_adds_nothing(spark, tmp_path):
    feed, deliveries, directory, messages, contacts = golden.frames(spark)
    ws = Workspace(str(tmp_path / "day"))
    _, snap = daily_reporting_run(spark, feed, deliveries, directory, messages, contacts,
                                  "2024-01-16", ws)
    again, snap2 = daily_reporting_run(spark, feed, deliveries, directory, messages,
                                       spark.read.parquet(snap), "2024-01-16", ws)
    facts = spark.read.parquet(ws.facts)
    assert facts.count() == facts.select("activity_id").distinct().count() == 6
    assert spark.read.parquet(ws.deliveries).count() == 2
    assert spark.read.parquet(snap2).count() == 3
    assert _rows(again) == Counter(golden.EXPECTED_REPORT)


def test_twelve_hour_clock(spark):
    feed, deliveries, directory, messages, contacts = golden.frames(spark)
    facts = activity_facts(feed, directory, messages, "2024-01-15", "2024-01-16")
    fwd = delivery_facts(deliveries, "2024-01-15", "2024-01-16")
    stored = enriched_contacts(facts, fwd, contacts, directory, "2024-01-16 00:00:00")
    lines = [r.line for r in format_response_lines(
        response_report(facts, fwd, stored, "2024-01-15", "2024-01-16", clock="12h")).collect()]
    assert any(line.endswith("|Open|OP|2024-01-15 03:04:05") for line in lines)
    assert any(line.endswith("|Sent|SE|2024-01-15 12:00:00") for line in lines)
    assert all("|2024-01-10 01:00:00|" in line for line in lines if line.startswith(golden.A))


def test_first_recipient_only(spark):
    _, deliveries, _, _, _ = golden.frames(spark)
    rows = merge_deliveries(explode_recipients(deliveries), first_recipient_only=True).collect()
    assert [(r.delivery_id, r.contact_id) for r in rows] == [("f1", golden.B)]
