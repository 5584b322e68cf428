"""Ledger-driven ingest of many windows equals one ingest per window; running it again finds nothing to do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.operators.ledger import newest_records
from mailtrail.plans import catchup
from mailtrail.plans.daily import Workspace
from mailtrail.plans.ingest import activity_facts, delivery_facts
from mailtrail.sources.tables import Tables

AS_OF = "2024-04-02 03:00:00"


@pytest.fixture
def small(spark, sf0001, tmp_path):
    t, ws = Tables(spark, sf0001), Workspace(str(tmp_path / "ws"))
    t.run_log.write.parquet(ws.ledger)
    return t, (t.activity_feed, t.delivery_feed, t.contact_directory, t.messages), ws


def _ledger(spark, ws):
    return spark.read.schema(schemas.RUN_LOG).parquet(ws.ledger)


def _check_figures(t, rows, day_end):
    """Totals and facts of some windows, by an ingest of each alone."""
    assert rows
    for r in rows:
        start, end = r.read_from, day_end(r)
        if r.type == schemas.FORWARD_TYPE:
            seen = t.delivery_feed.filter((F.col("type") == r.type) & ~F.coalesce("delivery_id", F.lit("")).isin("", "0")).withColumnRenamed("start", "at")
            facts, key = delivery_facts(t.delivery_feed, start, end), "delivery_id"
        else:
            seen = t.activity_feed.filter(F.col("activity_type") == r.type).withColumnRenamed("activity_at", "at")
            facts, key = activity_facts(t.activity_feed, t.contact_directory, t.messages, start, end, [r.type]), "activity_id"
        seen = seen.filter((F.col("at") >= F.lit(start)) & (F.col("at") < F.lit(end))).agg(F.count_distinct(key), F.max("at")).first()
        assert (r.total, r.last_event_at, r.facts) == (*seen, facts.count()), r


def test_catch_up(spark, small):
    import datetime as dt
    t, tables, ws = small
    found = catchup.catch_up_ingest(*tables, t.run_log, "2024-01-01", "2024-04-01", AS_OF, ws).collect()
    assert len(found) == 92 * 6
    read = [r for r in found if r.read_from is not None]
    assert {r.label for r in read} <= {"new", "resume"} and all(r.total == r.facts == 0 for r in found if r.read_from is None)
    _check_figures(t, sorted(read, key=lambda r: (-r.facts, r.type))[:3] + [r for r in read if r.type == schemas.FORWARD_TYPE][:2],
                   lambda r: dt.datetime.combine(r.day, dt.time()) + dt.timedelta(days=1))
    stored = spark.read.parquet(ws.facts)
    assert stored.count() == stored.select("activity_id").distinct().count() == sum(r.facts for r in read if r.type != schemas.FORWARD_TYPE)

    before = {r.run_id: r for r in t.run_log.collect()}
    after = {r.run_id: r for r in newest_records(_ledger(spark, ws)).collect()}
    touched = {r.run_id for r in found if r.label in ("resume", "stale_complete")}
    assert all(after[i].finished_at for i in touched) and all(after[i] == before[i] for i in set(before) - touched)
    assert len(after) - len(before) == sum(r.label == "new" for r in found)
    again = catchup.catch_up_ingest(*tables, _ledger(spark, ws), "2024-01-01", "2024-04-01", AS_OF, Workspace(ws.path("again")))
    assert again.filter(F.col("read_from").isNotNull() | (F.col("total") > 0)).count() == 0


def test_rerun_of_failed_windows(spark, small):
    import datetime as dt
    t, tables, ws = small
    found = catchup.rerun_failed_windows(*tables, t.run_log, AS_OF, ws).collect()
    rows = [type("Row", (), r.asDict() | {"read_from": dt.datetime.combine(r.window_from, dt.time())}) for r in found]
    _check_figures(t, rows[:4], lambda r: dt.datetime.combine(r.window_to, dt.time()))
    ledger = _ledger(spark, ws)
    added = ledger.join(t.run_log.select("run_id"), "run_id", "left_anti").collect()
    assert len(added) == len(found) and all(r.finished_at and r.message is None for r in added)
    assert min(r.run_id for r in added) > max(r.failed_run_id for r in found)
    assert catchup.rerun_failed_windows(*tables, ledger, AS_OF, Workspace(ws.path("again"))).count() == 0
