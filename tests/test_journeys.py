"""Journeys of contacts, persons, reach and bounce bursts on hand-worked, made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.operators import journeys, reach
from mailtrail.operators.asof import latest_before
from mailtrail.operators.people import same_person
from mailtrail.streaming import bursts

A, B, C = "contact-a", "contact-b", "contact-c"
T0 = dt.datetime(2024, 3, 1, 23, 0)


def at(minutes: float = 0, days: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, days=days)


def facts(spark, rows):
    """Facts from (activity id, contact, type, time, message)."""
    return spark.createDataFrame(
        [(i, c, kind, when, m, m and f"name of {m}") for i, c, kind, when, m in rows],
        "activity_id bigint, contact_id string, activity_type string, sent_at timestamp_ntz, message_id string, message_name string")


def test_the_last_send_before_the_first_opt_out_is_the_trigger(spark):
    rows = [(1, A, "send", at(0), "m1"), (2, A, "send", at(5), "m2"), (3, A, "send", at(5), "m3"), (4, A, "unsubscribe", at(5), "m1"),
            (5, A, "send", at(6), "m4"), (6, A, "unsubscribe", at(9), "m1"), (7, B, "unsubscribe", at(1), "m1"), (8, B, "send", at(2), "m1"),
            (9, C, "send", at(0), "m1")]
    got = {r.contact_id: tuple(r)[1:] for r in journeys.opt_out_triggers(facts(spark, rows)).collect()}
    assert got == {A: (at(5), at(5), "m3", "name of m3", 0), B: (at(1), None, None, None, None)}


def test_sessions_end_at_a_pause_of_half_an_hour(spark):
    """The first session runs on over midnight; its events are 29 minutes apart, across half-hour borders."""
    rows = [(i, A, "open" if i % 2 else "click", at(29 * i), f"m{i % 3}") for i in range(6)]
    rows += [(10, A, "open", at(29 * 5 + 30), "m1"), (11, B, "click", at(0), "m1"), (12, B, "send", at(10), "m1"), (13, B, "click", at(35), "m1")]
    got = sorted(map(tuple, journeys.contact_sessions(facts(spark, rows)).collect()))
    assert got == [(A, at(0), at(145), 3, 3, 3), (A, at(175), at(175), 1, 0, 1), (B, at(0), at(0), 0, 1, 1), (B, at(35), at(35), 0, 1, 1)]


def test_paths_in_order_within_seven_days(spark):
    week = 7 * 24 * 60
    rows = [(1, A, "send", at(0), "m1"), (2, A, "open", at(0), "m2"), (3, A, "click", at(0), "m1"), (4, A, "unsubscribe", at(week), "m1"),
            (5, A, "unsubscribe", at(week + 1), "m1"),  # a minute too late
            (6, B, "send", at(0), "m1"), (7, B, "click", at(1), "m1"), (8, B, "open", at(2), "m1"), (9, B, "unsubscribe", at(3), "m1"),
            (10, B, "click", at(4), "m1"), (11, B, "send", at(5), "m1"), (12, B, "unsubscribe", at(6), "m1")]
    got = sorted(map(tuple, journeys.message_paths(facts(spark, rows)).collect()))
    assert got == [(4, A, at(0), at(0), at(0), at(week)), (12, B, at(0), at(2), at(4), at(6))]


def test_history_takes_the_values_of_the_time(spark):
    updates = [(1, "CONTACT-A", None, None, "c1", "x", at(0)), (2, A, None, None, "c2", None, at(0)), (3, A, None, None, None, "", at(10))]
    rows = [(i, A, "open", at(m), "m1") for i, m in enumerate([-1, 0, 9, 10, 99])] + [(9, B, "open", at(5), "m1")]
    found = journeys.contact_history(facts(spark, rows), spark.createDataFrame(updates, schemas.CONTACT_UPDATES))
    got = {r.activity_id: (r.campaign_cd, r.cell_cd, r.since) for r in found.collect()}
    late, none = (None, "", at(10)), (None, None, None)
    assert got == {0: none, 1: ("c2", None, at(0)), 2: ("c2", None, at(0)), 3: late, 4: late, 9: none}


def test_latest_row_before_equals_brute_force(spark):
    """Random times over a few days, with ties, days without rows and rows without a key."""
    rng = random.Random(1)
    row = lambda i: (i, rng.choice([A, B, None]), at(60 * rng.randint(0, 200)))
    rows, others = [row(i) for i in range(300)], [row(i) for i in range(60)]
    frames = [spark.createDataFrame(r, f"{name} long, who string, at timestamp_ntz") for name, r in (("id", rows), ("other", others))]
    found = {r.id: r.latest and (r.latest.at, r.latest.other) for r in latest_before(*frames, "who", "at", ["other"]).collect()}
    assert found == {i: max(((t, o) for o, k, t in others if k and k == who and t <= when), default=None) for i, who, when in rows}


def test_sends_after_the_last_response_are_unanswered(spark):
    rows = [(1, A, "send", at(0), "m1"), (2, A, "open", at(5), "m1"), (3, A, "send", at(5), "m1"), (4, A, "send", at(6), "m1"),
            (5, B, "send", at(1), "m1"), (6, B, "send", at(3), "m1"), (7, C, "send", at(1), "m1"), (8, C, "click", at(2), "m1")]
    got = sorted(map(tuple, journeys.unresponsive_contacts(facts(spark, rows)).collect()))
    assert got == [(A, 1, at(6), at(6), at(5)), (B, 2, at(1), at(3), None)]


def test_cohorts_keep_weeks_without_activity(spark):
    """1 March 2024 was a Friday; an open before the cohort's week counts nowhere."""
    rows = [(1, A, "send", at(0), "m1"), (2, B, "send", at(1), "m1"), (3, B, "open", at(-600), "m1"), (4, A, "open", at(0, 14), "m1"),
            (5, A, "click", at(0, 14), "m1"), (6, C, "open", at(0, -9), "m1"), (7, C, "send", at(0, 7), "m1")]
    first, second = dt.date(2024, 2, 26), dt.date(2024, 3, 4)
    got = sorted(map(tuple, journeys.engagement_cohorts(facts(spark, rows)).collect()))
    assert got == [(first, 0, 2, 1, 0.5), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 0, 0.0), (second, 1, 1, 0, 0.0)]


def test_persons_are_linked_over_several_steps(spark):
    """a-b share an address once stored and since changed, b-c a customer number; values that say nothing link no one."""
    blank = {f.name: None for f in schemas.CONTACTS.fields}
    stored = [("a", "X@example.com ", None), ("d", "NOT FOUND", " "), ("e", "not found", "0"), ("", "x@example.com", None)]
    contacts = spark.createDataFrame([tuple((blank | dict(contact_id=i, contact_email=e, customer_number=n)).values()) for i, e, n in stored], schemas.CONTACTS)
    updates = spark.createDataFrame([(1, "B", "x@example.com", None, None, None, at(0)), (2, "b", "new@example.com", "N1", None, None, at(1)),
                                     (3, "c", None, "N1 ", None, None, at(0)), (4, "f", "", "n1", None, None, at(0))], schemas.CONTACT_UPDATES)
    got = {r.contact_id: (r.person_id, r.contacts) for r in same_person(contacts, updates).collect()}
    assert got == {**{i: ("a", 3) for i in "abc"}, **{i: (i, 1) for i in "def"}}


def test_a_long_chain_of_contacts_is_one_person(spark):
    n = 300
    updates = spark.createDataFrame([(2 * i + j, f"c{i:04d}", f"mail{i + j}@example.com", None, None, None, at(0)) for i in range(n) for j in (0, 1)],
                                    schemas.CONTACT_UPDATES)
    got = same_person(spark.createDataFrame([], schemas.CONTACTS), updates)
    assert {(r.person_id, r.contacts) for r in got.collect()} == {("c0000", n)}


def test_reach_of_ranges_from_daily_state(spark, tmp_path):
    path = str(tmp_path / "daily")
    rows = [(1, A, "send", at(0), "m1"), (2, A, "open", at(0, 1), "m1"), (3, B, "send", at(0, 1), "m1"), (4, B, "send", at(0, 2), "m1")]
    reach.write_daily_reach(facts(spark, rows[:1]), path)
    first = sorted(os.listdir(os.path.join(path, "day=2024-03-01")))
    reach.write_daily_reach(facts(spark, rows[1:]), path)
    assert sorted(os.listdir(os.path.join(path, "day=2024-03-01"))) == first
    day = lambda d: dt.date(2024, 3, d)
    ranges = [(1, day(1), day(2)), (2, day(1), day(9)), (3, day(3), day(4)), (4, day(5), day(9)), (5, dt.date(1, 1, 1), dt.date(9999, 1, 1))]
    found = reach.reach_of_ranges(spark.createDataFrame(ranges, "request_id long, range_from date, range_to date"), spark.read.parquet(path))
    assert {r.request_id: (r.reach, r.responders) for r in found.collect()} == {1: (1, 0), 2: (2, 1), 3: (1, 0), 4: (0, 0), 5: (2, 1)}


def test_cube_tells_empty_values_from_all_values(spark):
    rows = [("a", "c1", "", "OP", "2024-01-05 00:00:00"), ("a", "c1", "", "OP", "2024-02-05 00:00:00"), ("b", "c1", "x", "CL", "2024-01-05 00:00:00")]
    cube = reach.response_cube(spark.createDataFrame(rows, "contact_id string, campaign_cd string, cell_cd string, action_type_code string, action_date string"))
    got = {tuple(r)[:4]: (r.responses, r.contacts) for r in cube.collect()}
    assert len(got) == cube.count() and got[None, None, None, None] == (3, 2)
    assert got[None, "", None, None] == (2, 1) and got["c1", None, None, "2024-01"] == (2, 2) and got["c1", "", "OP", "2024-02"] == (1, 1)


def test_most_active_contacts(spark):
    clicks = spark.range(20_000).select(
        F.col("id").alias("activity_id"), F.lit("click").alias("activity_type"),
        F.when(F.col("id") % 10 == 0, "scanner").when(F.col("id") % 100 == 1, "inbox").when(F.col("id") % 300 == 2, "rare")
        .otherwise(F.concat(F.lit("c"), F.col("id") % 9_000)).alias("contact_id"))
    for tracked in (65_536, 4_096):
        got = {r.contact_id: r.clicks for r in reach.most_active_contacts(clicks, tracked=tracked).collect()}
        assert got == {"scanner": pytest.approx(2_000, rel=0.05), "inbox": pytest.approx(200, rel=0.05)}
    assert reach.most_active_contacts(clicks.limit(0)).count() == 0
