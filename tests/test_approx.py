"""Approximate queries stay within their stated bounds of brute-force exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mailtrail.operators.reach import approx_reach_of_ranges, write_daily_sketches
from mailtrail.operators.rollups import open_latencies
from mailtrail.plans import jobs


def test_daily_reach_within_five_percent(spark, sf001):
    facts = jobs._facts(jobs.Tables(spark, sf001))
    exact = {(r.day, r.message_id): r.n for r in facts.groupBy(
        F.to_date("sent_at").alias("day"), "message_id").agg(
        F.count_distinct("contact_id").alias("n")).collect()}
    approx = {(r.day, r.message_id): r.reach
              for r in jobs.approx_daily_reach(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_campaign_reach_within_five_percent(spark, sf001):
    report = jobs.response_report(spark, sf001, *jobs.FULL_SPAN)
    exact = {r.campaign_cd: (r.o, r.c) for r in report.groupBy("campaign_cd").agg(
        F.count_distinct(F.when(F.col("action_type_code") == "OP", F.col("contact_id"))).alias("o"),
        F.count_distinct(F.when(F.col("action_type_code") == "CL", F.col("contact_id"))).alias("c"),
    ).collect()}
    approx = {r.campaign_cd: (r.openers, r.clickers)
              for r in jobs.approx_campaign_reach(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, (o, c) in exact.items():
        ao, ac = approx[k]
        assert (ao == 0) == (o == 0) and abs(ao - o) <= 0.05 * o
        assert (ac == 0) == (c == 0) and abs(ac - c) <= 0.05 * c


def test_latency_quantiles_within_rank_bound(spark, sf001):
    lat = open_latencies(jobs.engagement_rollup(spark, sf001)).collect()
    by_message = {}
    for r in lat:
        by_message.setdefault(r.message_id, []).append(r.latency_s)
    got = {r.message_id: r for r in jobs.approx_open_latency_quantiles(spark, sf001).collect()}
    assert got.keys() == by_message.keys()
    for m, values in by_message.items():
        values.sort()
        n = len(values)
        assert got[m].n == n
        tol = math.ceil(0.01 * n)
        for p, v in ((0.5, got[m].median_s), (0.9, got[m].p90_s)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_reach_of_ranges_within_five_percent(spark, sf001):
    exact = {r.request_id: r for r in jobs.exact_reach_of_any_period(spark, sf001).collect()}
    approx = {r.request_id: r for r in jobs.reach_of_any_period(spark, sf001).collect()}
    assert approx.keys() == exact.keys() and any(r.reach for r in exact.values())
    for k, want in exact.items():
        got = approx[k]
        assert (got.range_from, got.range_to) == (want.range_from, want.range_to)
        for n, m in ((want.reach, got.reach), (want.responders, got.responders)):
            assert (m == 0) == (n == 0) and abs(m - n) <= 0.05 * n


def test_a_new_day_leaves_the_sketches_of_others(spark, tmp_path):
    def facts(*rows):
        return spark.createDataFrame(rows, "day string, contact_id string, activity_type string").selectExpr(
            "CAST(day AS timestamp_ntz) AS sent_at", "contact_id", "activity_type")

    path = str(tmp_path / "daily")
    write_daily_sketches(facts(("2024-01-01 10:00:00", "a", "send"), ("2024-01-01 11:00:00", "b", "open")), path)
    first = spark.read.parquet(path).collect()
    write_daily_sketches(facts(("2024-01-02 10:00:00", "b", "send"), ("2024-01-02 23:59:59", "c", "send")), path)
    assert spark.read.parquet(path).filter("day = '2024-01-01'").collect() == first
    ranges = spark.createDataFrame([(1, "2023-12-01", "2024-02-01"), (2, "2024-01-02", "2024-01-03"), (3, "2025-01-01", "2025-01-02")],
                                   "request_id bigint, f string, t string").selectExpr(
        "request_id", "CAST(f AS date) AS range_from", "CAST(t AS date) AS range_to")
    found = approx_reach_of_ranges(ranges, spark.read.parquet(path)).collect()
    assert sorted((r.request_id, r.reach, r.responders) for r in found) == [(1, 3, 1), (2, 2, 0), (3, 0, 0)]
