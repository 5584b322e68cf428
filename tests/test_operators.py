"""Operator behaviour on small tables built in the tests, and properties."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.operators import contacts as con
from mailtrail.operators import ledger as led
from mailtrail.operators.merge import upsert
from mailtrail.operators.rollups import engagement_rollup
from mailtrail.plans.enrich import enriched_contacts
from mailtrail.plans.ingest import activity_facts, delivery_facts
from mailtrail.sources.sinks import read_response_files, write_monthly, write_response_files
from tests import golden

T0 = dt.datetime(2024, 1, 1)


def _contact(cid, email, campaign=None, **kw):
    base = {f.name: None for f in schemas.CONTACTS.fields}
    base.update(contact_id=cid, contact_email=email, campaign_cd=campaign, status="active",
                msg_pref="html", source="api", created_at=T0, soft_bounce_count=0,
                hard_bounce_count=0, valid="Y", added_at=T0)
    base.update(kw)
    return tuple(base[f.name] for f in schemas.CONTACTS.fields)


def test_upsert_equals_row_by_row_fold(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 5), i, rnd.choice([None, rnd.randint(0, 9)]), rnd.randint(0, 9))
            for i in range(300)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k int, seq int, v int, n int")
    got = {r.k: (r.first_v, r.last_v, r.last_present, r.least_n, r.total)
           for r in upsert(None, df.select("k", "seq", F.col("v").alias("first_v"),
                                           F.col("v").alias("last_v"),
                                           F.col("v").alias("last_present"),
                                           F.col("n").alias("least_n"), F.col("n").alias("total")),
                           ["k"], ["seq"],
                           {"first_v": "keep", "last_v": "overwrite",
                            "last_present": "overwrite_present", "least_n": "least",
                            "total": "add"}).collect()}
    want = {}
    for k, _, v, n in sorted(rows, key=lambda r: r[1]):
        if k not in want:
            want[k] = [v, v, v, n, n]
        else:
            s = want[k]
            s[1] = v
            s[2] = v if v is not None else s[2]
            s[3] = min(s[3], n)
            s[4] += n
    assert got == {k: tuple(v) for k, v in want.items()}


def test_engagement_rollup_ignores_order_and_partitioning(spark, sf0001):
    from mailtrail.sources.tables import Tables
    t = Tables(spark, sf0001)
    facts = activity_facts(t.activity_feed, t.contact_directory, t.messages)
    a = engagement_rollup(facts).collect()
    b = engagement_rollup(facts.orderBy(F.rand(3)).repartition(5)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_monthly_append_is_idempotent_and_keeps_other_days(spark, tmp_path):
    feed, _, directory, messages, _ = golden.frames(spark)
    path = str(tmp_path / "facts")
    day1 = activity_facts(feed, directory, messages, "2024-01-15", "2024-01-16")
    write_monthly(day1, path, "sent_at", ["activity_id"])
    write_monthly(day1, path, "sent_at", ["activity_id"])
    day2 = activity_facts(feed, directory, messages, "2024-01-16", "2024-01-17")
    write_monthly(day2, path, "sent_at", ["activity_id"], [(2024, 1)])
    stored = spark.read.parquet(path)
    assert stored.count() == 7
    assert stored.select("activity_id").distinct().count() == 7
    old = day1.withColumn("sent_at", F.lit("1999-12-31 00:00:00").cast("timestamp_ntz"))
    refused = write_monthly(old, path, "sent_at", ["activity_id"])
    assert refused.count() == 6 and spark.read.parquet(path).count() == 7


def test_enrichment_leaves_nothing_pending(spark):
    feed, deliveries, directory, messages, contacts = golden.frames(spark)
    facts = activity_facts(feed, directory, messages)
    fwd = delivery_facts(deliveries)
    stored = enriched_contacts(facts, fwd, contacts, directory, "2024-01-16 00:00:00")
    assert con.pending_contacts(facts, fwd, stored).count() == 0
    assert con.missing_contacts(facts, stored).count() == 0
    assert stored.count() == 3


def test_known_contact_changes_only_email(spark):
    stored = spark.createDataFrame([_contact(golden.A, "old@example.com", "FROZEN")],
                                   schemas.CONTACTS)
    changes = spark.createDataFrame(
        [(golden.A.upper(), "new@example.com", "NEWCAMP", "9", None)],
        "contact_id string, contact_email string, campaign_cd string, cell_cd string, "
        "rundate timestamp_ntz")
    row = con.merge_contacts(stored, changes, "2024-03-01 02:00:00").first()
    assert row.contact_id == golden.A and row.contact_email == "new@example.com"
    assert row.campaign_cd == "FROZEN" and row.modified_at == dt.datetime(2024, 3, 1, 2)
    assert row.added_at == T0


def test_tombstones_count_as_stored(spark):
    stored = spark.createDataFrame([_contact(golden.C, "NOT FOUND"), _contact(golden.B, "")],
                                   schemas.CONTACTS)
    facts = spark.createDataFrame([(golden.C,), (golden.B,), (golden.A,)], "contact_id string")
    assert [r.contact_id for r in con.missing_contacts(facts, stored).collect()] == [golden.A]
    flags = {r.contact_id: (r.has_email, r.is_resolved)
             for r in con.flag_has_email(stored).collect()}
    assert flags == {golden.C: (True, False), golden.B: (False, False)}


def _run(run_id, type_, frm, to, last=None, message=None, started=None, modified=None,
         finished=None, exp_started=None, exp_finished=None, feed="activity"):
    return (run_id, feed, type_, frm, to, last, 1, message, started, modified, finished,
            exp_started, exp_finished)


def test_high_water_mark_takes_newest_run(spark):
    d = dt.date(2024, 1, 1)
    runs = spark.createDataFrame([
        _run(1, "send", d, d, last=dt.datetime(2024, 1, 5)),
        _run(2, "send", d, d, last=dt.datetime(2024, 1, 3)),
        _run(3, "send", d, d, last=None),
    ], schemas.RUN_LOG)
    marks = {r.type: r.last_event_at for r in led.high_water_marks(runs).collect()}
    assert marks["send"] == dt.datetime(2024, 1, 3)
    assert marks["open"] == dt.datetime(2002, 1, 1)


def test_every_run_label(spark):
    as_of = dt.datetime(2024, 4, 2, 3)
    fresh, edge, stale = (as_of - dt.timedelta(seconds=60), as_of - dt.timedelta(seconds=7200),
                          as_of - dt.timedelta(seconds=7201))
    d = dt.date(2024, 3, 1)
    nd = dt.date(2024, 3, 2)
    runs = spark.createDataFrame([
        _run(10, "send", d, dt.date(2024, 3, 1)),
        _run(11, "open", d, nd, message="boom", modified=fresh),
        _run(12, "click", d, nd, finished=fresh, modified=fresh),
        _run(13, "bounce", d, nd, modified=edge),
        _run(14, "unsubscribe", d, nd, modified=stale),
        _run(15, "view", d, nd, modified=stale, last=dt.datetime(2024, 3, 2)),
        _run(16, "conversion", d, nd, started=stale, last=dt.datetime(2024, 3, 1, 12)),
    ], schemas.RUN_LOG)
    reqs = spark.createDataFrame([
        (1, "activity", "send", "2024-03-01", "2024-03-02", as_of),
        (2, "activity", "open", "2024-03-01", "2024-03-02", as_of),
        (3, "activity", "click", "2024-03-01", "2024-03-02", as_of),
        (4, "activity", "bounce", "2024-03-01", "2024-03-02", as_of),
        (5, "activity", "unsubscribe", "2024-03-01", "2024-03-02", as_of),
        (6, "activity", "view", "2024-03-01", "2024-03-02", as_of),
        (7, "activity", "conversion", "2024-03-01", "2024-03-02", as_of),
        (8, "activity", "send", "2024-03-05", "2024-03-06", as_of),
        (9, "activity", "send", "2024-03-05", "2024-03-05", as_of),
        (10, "activity", "send", "2024/03/05", None, as_of),
        (11, "export", None, "2024-03-05", None, as_of),
    ], schemas.RUN_REQUESTS)
    got = {r.request_id: (r.label, r.resume_from)
           for r in led.classify_runs(reqs, runs, as_of).collect()}
    assert got == {
        1: ("range_conflict", None), 2: ("failed", None), 3: ("completed", None),
        4: ("running", None), 5: ("dead", None), 6: ("stale_complete", None),
        7: ("resume", dt.datetime(2024, 3, 1, 12)), 8: ("new", None), 9: ("invalid", None),
        10: ("invalid", None)}


def test_empty_slice_gets_header_only(spark, tmp_path):
    lines = spark.createDataFrame([(dt.date(2024, 1, 1), "x|y")], "slice_start date, line string")
    slices = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),)],
                                   "slice_start date")
    path = str(tmp_path / "files")
    for _ in range(2):
        write_response_files(lines, slices, path, "h1|h2")
    got = sorted((r.slice_start.isoformat(), r.line)
                 for r in read_response_files(spark, path).collect())
    assert got == [("2024-01-01", "h1|h2"), ("2024-01-01", "x|y"), ("2024-02-01", "h1|h2")]


def test_bad_export_ranges_write_nothing(spark, tmp_path):
    import os

    import pytest

    from mailtrail.plans.export import export_response_report, month_slices, resolve_export_range
    feed, deliveries, directory, messages, contacts = golden.frames(spark)
    facts = activity_facts(feed, directory, messages)
    fwd = delivery_facts(deliveries)
    for lo, hi in [("2024-02-10", "2024-01-01"), ("2024/01/05", None), ("2024-02-30", None),
                   (" 2024-01-01", "2024-02-01"), ("2024-13", None)]:
        path = str(tmp_path / f"x{abs(hash((lo, hi)))}")
        with pytest.raises(ValueError):
            export_response_report(facts, fwd, contacts, None, lo, hi, path)
        assert not os.path.exists(path)
    assert resolve_export_range("2024-02", None) == (dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    assert month_slices(dt.date(2024, 1, 10), dt.date(2024, 1, 10)) == []
