"""Events and deliveries that land again with other values; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from mailtrail import schemas
from mailtrail.operators.ledger import exportable_windows, newest_records
from mailtrail.plans.daily import Workspace, backfill_window_range, daily_reporting_run

CONTACT = "00000000-0000-0000-0000-00000000000a"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def _tables(spark):
    events = [  # event 1 first lands without a contact, then complete; event 2 stays incomplete
        (1, at(10, 9), "send", None, "m1", "d1", None, at(10, 10)),
        (1, at(10, 9), "send", CONTACT, "m1", "d1", None, at(10, 11)),
        (2, at(10, 9), "open", CONTACT, None, "d1", None, at(10, 11)),
    ]
    moved = [{"type": "subscriber", "id": CONTACT}]
    deliveries = [  # the start moves past midnight when the delivery lands again
        ("f1", at(10, 23, 57), "m1", "sending", "forwardtoafriend", moved, at(11, 0)),
        ("f1", at(11, 0, 7), "m1", "sent", "forwardtoafriend", moved, at(11, 2)),
    ]
    return (spark.createDataFrame(events, schemas.ACTIVITY_FEED),
            spark.createDataFrame(deliveries, schemas.DELIVERY_FEED),
            spark.createDataFrame([(CONTACT, "a@example.com", None)], schemas.CONTACT_DIRECTORY),
            spark.createDataFrame([("m1", "Hello")], schemas.MESSAGES),
            spark.createDataFrame([], schemas.CONTACTS))


def test_days_in_a_row(spark, tmp_path):
    tables = _tables(spark)
    days, whole = Workspace(str(tmp_path / "days")), Workspace(str(tmp_path / "whole"))
    contacts, rows = tables[-1], []
    for day in (11, 12):
        report, snapshot = daily_reporting_run(spark, *tables[:4], contacts, at(day), days)
        rows += [(r.action_type_code, r.action_date) for r in report.collect()]
        contacts = spark.read.schema(schemas.CONTACTS).parquet(snapshot)
    expected = [("FR", "2024-01-10 23:57:00"), ("FR", "2024-01-11 00:07:00"),
                ("SE", "2024-01-10 09:00:00")]
    assert sorted(rows) == expected
    replay = backfill_window_range(spark, *tables, at(10), at(12), whole)
    assert sorted((r.action_type_code, r.action_date) for r in replay.collect()) == expected
    for ws in (days, whole):
        assert [r.start for r in spark.read.parquet(ws.deliveries).collect()] == [at(10, 23, 57)]
    ledger = spark.read.schema(schemas.RUN_LOG).parquet(days.ledger)
    runs = newest_records(ledger).collect()
    assert len({r.run_id for r in runs}) == len(runs) == 12
    assert all(r.export_started_at and r.export_finished_at for r in runs)
    assert exportable_windows(ledger).count() == 0


def test_files_hold_narrow_time_ranges(spark, tmp_path):
    from pyspark.sql import functions as F

    from mailtrail.sources.sinks import write_monthly
    rows = spark.range(20_000).select("id", (F.lit(at(1)) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.pmod(F.col("id") * 7919, F.lit(40_000)).cast("int"))).alias("at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_monthly(rows.repartition(8), str(tmp_path / "t"), "at", ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = (spark.read.parquet(str(tmp_path / "t")).groupBy(F.input_file_name(), "month")
             .agg(F.min("at").alias("lo"), F.max("at").alias("hi")).orderBy("lo").collect())
    assert len(files) <= 8 + 1
    assert all(a.hi <= b.lo for a, b in zip(files, files[1:]))


def test_a_large_feed_is_sorted_in_more_tasks(spark, monkeypatch):
    from mailtrail.operators import activities

    monkeypatch.setattr(activities, "LANDINGS_PER_TASK", 100)
    feed = spark.range(4000).selectExpr("id % 2000 AS activity_id", "timestamp_ntz'2024-01-10' + make_interval(0, 0, 0, 0, 0, 0, id) AS landed_at")
    firsts = activities.dedupe_activity_feed(feed)
    assert firsts.rdd.getNumPartitions() == 41 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert firsts.count() == 2000 and firsts.agg({"landed_at": "max"}).first()[0] == at(10, 0, 33) + dt.timedelta(seconds=19)


def _events_that_move():
    """Made-up landings: events that land again at another time, unchanged, or complete only later."""
    other = CONTACT.replace("a", "B")
    return [
        (1, at(10, 9), "send", CONTACT, "m1", "d1", None, at(10, 10)),
        (1, at(11, 9), "send", CONTACT, "m1", "d1", None, at(11, 10)),
        (2, at(11, 9), "open", None, "m1", "d1", None, at(10, 10)),
        (2, at(10, 8), "open", other, "m1", "d1", None, at(11, 10)),
        (3, at(10, 7), "click", other, "m1", "d|1", None, at(10, 11)),
        (3, at(10, 7), "click", CONTACT, "m1", "d|1", None, at(10, 10)),
        (4, at(10, 7), "bounce", CONTACT, "m1", "d1", "soft", at(10, 10)),
        (5, at(10, 7), "bounce", CONTACT, "m2", "d1", schemas.HARD_BOUNCE_TYPES[0], at(10, 10)),
        (6, at(10, 7), "bounce", other, "m1", "d1", schemas.HARD_BOUNCE_TYPES[0], at(10, 10)),
        (7, at(11, 7), "open", "Not-A-Uuid", "m1", "", None, at(11, 8)),
        (7, at(11, 7), "open", "Not-A-Uuid", "m1", "d1", None, at(11, 9)),
    ]


def test_facts_in_time_order_are_the_accepted_landings(spark):
    from mailtrail.operators.stats import activity_ingest_stats, ingest_stats_and_moved_events
    from mailtrail.plans.ingest import activity_facts, activity_facts_in_time_order
    _, _, directory, messages, _ = _tables(spark)
    feed = spark.createDataFrame(_events_that_move(), schemas.ACTIVITY_FEED)
    stats, moved = ingest_stats_and_moved_events(feed, at(10), at(12))
    assert sorted(r.activity_id for r in moved.collect()) == [1, 2]
    assert sorted(stats.collect()) == sorted(activity_ingest_stats(feed, at(10), at(12)).collect())
    facts = activity_facts_in_time_order(feed, directory, messages, at(10), at(12), moved)
    expected = activity_facts(feed, directory, messages, at(10), at(12))
    assert sorted(map(str, facts.collect())) == sorted(map(str, expected.collect()))
    assert sorted(r.activity_id for r in facts.collect()) == [1, 2, 3, 5, 7]


def test_facts_are_shuffled_once_to_be_chosen_and_stored(spark):
    from mailtrail.plans.ingest import activity_facts_in_time_order
    _, _, directory, messages, _ = _tables(spark)
    feed = spark.createDataFrame([r for r in _events_that_move() if r[0] > 2], schemas.ACTIVITY_FEED)
    none = spark.createDataFrame([], "activity_id long")
    facts = activity_facts_in_time_order(feed, directory, messages, at(10), at(12), none)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning(activity_at") == 1
    assert "Exchange hashpartitioning(activity_id" not in plan
    assert "Exchange hashpartitioning(activity_at" not in plan


def test_backfill_files_hold_the_report(spark, tmp_path):
    from pyspark.sql import functions as F

    from mailtrail.functions.formatting import pipe_line
    from mailtrail.operators.report import REPORT_HEADER
    from mailtrail.sources.sinks import read_response_files
    feed, *others = _tables(spark)
    ws = Workspace(str(tmp_path / "whole"))
    report = backfill_window_range(spark, spark.createDataFrame(_events_that_move(), feed.schema),
                                   *others, at(10), at(13), ws)
    lines = report.select("day", pipe_line(schemas.REPORT_COLUMNS).alias("line")).collect()
    heads = [(at(day).date(), REPORT_HEADER) for day in (10, 11, 12)]
    written = read_response_files(spark, ws.responses).select("slice_start", F.col("line"))
    assert len(lines) == 7
    assert sorted(map(tuple, written.collect())) == sorted([*map(tuple, lines), *heads])
