"""Column functions: ids, run-date parsing, time arithmetic, report text, month slices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailtrail.functions.formatting import format_ts, pipe_line
from mailtrail.functions.ids import canonical_contact_id, canonical_id, id_bytes, id_key, is_empty_id
from mailtrail.functions.months import explode_month_slices, resolve_range
from mailtrail.functions.times import seconds_between, wall_clock_instant
from mailtrail.operators.positions import with_position

DASHED = "0f8ba033-4932-ab71-f70f-a3d826d4fed4"


@pytest.mark.parametrize("raw,canon,strict", [
    (DASHED, DASHED, DASHED),
    (DASHED.upper(), DASHED, DASHED),
    (DASHED.replace("-", ""), DASHED, DASHED),
    (DASHED.replace("-", "").upper(), DASHED, DASHED),
    ("5e0a91c20000000000000000000000a10c01", "5e0a91c20000000000000000000000a10c01",
     "5e0a91c20000000000000000000000a10c01"),
    ("", "", None),
    ("0", "0", None),
    ("Unknown-Id", "unknown-id", None),
])
def test_ids(spark, raw, canon, strict):
    row = spark.createDataFrame([(raw,)], "r string").select(
        canonical_contact_id("r").alias("c"), canonical_id("r").alias("s"),
        id_bytes("r").alias("b"), id_key("r").alias("k")).first()
    assert row.c == canon and row.s == strict
    assert (row.b is None) == (strict is None)
    if strict is not None:
        assert bytes(row.b).hex() == strict.replace("-", "")


def test_empty_ids(spark):
    rows = spark.createDataFrame([(None,), ("",), ("0",), (" ",), ("00",)], "r string").select(
        is_empty_id("r").alias("e")).collect()
    assert [r.e for r in rows] == [True, True, True, False, False]


def test_time_arithmetic_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-10 01:00:00")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"),
                   F.col("b").cast("timestamp_ntz").alias("b"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("America/New_York", "UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(seconds_between("b", "a").alias("s"), format_ts("a").alias("f"),
                          F.unix_seconds(wall_clock_instant("a")).alias("u")).first()
            results.append((r.s, r.f, r.u))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results == [(5400, "2024-03-10 02:30:00", 1710037800)] * 3


def test_twelve_hour_format(spark):
    df = spark.createDataFrame([("2024-01-15 00:00:00",), ("2024-01-15 15:04:05",),
                                ("2024-01-15 12:30:00",), (None,)], "t string")
    got = [r.f for r in df.select(format_ts(F.col("t").cast("timestamp_ntz"), "12h")
                                  .alias("f")).collect()]
    assert got == ["2024-01-15 12:00:00", "2024-01-15 03:04:05", "2024-01-15 12:30:00", ""]


def test_pipe_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([("a|b", 'say "hi"', "plain", None)], "a string, b string, c string, d string")
    assert df.select(pipe_line(["a", "b", "c", "d"]).alias("l")).first().l == \
        '"a|b"|"say ""hi"""|plain|'


def test_month_slices_edge_cases(spark):
    reqs = spark.createDataFrame([
        (1, "2023-12-30", "2024-02-05"), (2, "2024-02", None), (3, "2023-06-15", "2024-01-01"),
        (4, "2024-01-10", "2024-01-10"), (5, "2024-01-10", "2024-01-01"), (6, "2024/01/05", None),
        (7, "2024-02-30", "2024-03-01"), (8, " 2024-01-01", "2024-02-01"),
    ], "id int, f string, t string")
    s, e = resolve_range("f", "t")
    got = {}
    for r in explode_month_slices(reqs.select("id", s.alias("s"), e.alias("e")), "s", "e").collect():
        got.setdefault(r.id, []).append((r.slice_start.isoformat(), r.slice_end.isoformat()))
    assert sorted(got[1]) == [("2023-12-30", "2024-01-01"), ("2024-01-01", "2024-02-01"),
                              ("2024-02-01", "2024-02-05")]
    assert got[2] == [("2024-02-01", "2024-03-01")]
    assert len(got[3]) == 7 and all(a < b for a, b in got[3])
    assert set(got) == {1, 2, 3}


def test_positions_are_consecutive(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(7)
    rows = with_position(df, ["v"], num_partitions=5).collect()
    assert sorted((r.position, r.v) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_month_slices_tile_random_ranges(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(200):
        a = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 700))
        b = a + dt.timedelta(days=rnd.randint(0, 400))
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "id int, s date, e date")
    slices = {}
    for r in explode_month_slices(df, "s", "e").collect():
        slices.setdefault(r.id, []).append((r.slice_start, r.slice_end))
    for i, a, b in rows:
        parts = sorted(slices.get(i, []))
        if a == b:
            assert not parts
            continue
        assert parts[0][0] == a and parts[-1][1] == b
        assert all(p[1] == q[0] for p, q in zip(parts, parts[1:]))
        assert all(s < e and (e.day == 1 or e == b) for s, e in parts)
        assert all(s.month == (e - dt.timedelta(days=1)).month for s, e in parts)


def test_packed_ids(spark):
    from mailtrail.functions.ids import pack_id, packed_id_key, unpack_id
    uuid = "0a1b2c3d-0000-1111-2222-333344445555"
    ids = [uuid, uuid.upper(), uuid.replace("-", ""), "", "0", "sixteen letters!", " é|", uuid + "\n",
           uuid.replace("-", "") + "\n", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select(
        "id", unpack_id(pack_id("id")).alias("back"), pack_id("id").alias("packed"),
        id_key("id").alias("key"), packed_id_key("id").alias("packed_key")).collect()
    assert [r.back for r in rows] == [r.id for r in rows] == ids
    assert len(rows[0].packed) == len(rows[1].packed_key) == 16
    for a in rows:
        for b in rows:
            assert (a.key == b.key) == (a.packed_key == b.packed_key)
