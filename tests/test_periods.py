"""Exports of ready windows and corrections of sent reports, on hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from mailtrail import schemas
from mailtrail.operators.ledger import exportable_windows
from mailtrail.plans.periods import (CORRECTION_COLUMNS, export_ready_windows, export_response_corrections,
                                     response_corrections)
from mailtrail.sources.sinks import path_exists
from tests import golden
from tests.golden import A, B, ts

DAY, NEXT = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


def _contacts(spark, *ids):
    return spark.createDataFrame([tuple({"contact_id": i}.get(f.name) for f in schemas.CONTACTS.fields) for i in ids],
                                 schemas.CONTACTS)


def _runs(spark, *windows):
    """One finished run per window and type."""
    rows = []
    for start, end in windows:
        for type_ in schemas.ALL_FEED_TYPES:
            at = ts("2024-01-20 00:00:00")
            rows.append((len(rows) + 1, "activity", type_, start, end, None, 1, None, at, at, at, None, None))
    return spark.createDataFrame(rows, schemas.RUN_LOG)


@pytest.mark.parametrize("at_once", [1, 31])
def test_every_ready_window_is_exported_once(spark, tmp_path, at_once):
    feed, deliveries, directory, _, _ = golden.frames(spark)
    week, empty = (DAY, dt.date(2024, 1, 22)), (dt.date(2024, 1, 10), dt.date(2024, 1, 11))
    runs = _runs(spark, week, (DAY, NEXT), empty)
    failed = _runs(spark, (NEXT, dt.date(2024, 1, 17))).selectExpr(
        *[{"run_id": "run_id + 100 AS run_id", "message": "'timeout' AS message"}.get(c, c) for c in runs.columns])
    files, ledger = str(tmp_path / "files"), str(tmp_path / "ledger")
    rows, after = export_ready_windows(feed, deliveries, directory, _contacts(spark, A, B), runs.unionByName(failed), files,
                                       ledger, "2024-01-21 06:00:00", at_once)
    found = sorted((r.window_to, r.contact_id, r.action_type_code, r.action_date[11:]) for r in rows.collect())
    day = [(A, "CL", "15:05:00"), (A, "FR", "18:00:00"), (A, "OP", "09:30:00"), (A, "OP", "15:04:05"), (A, "SE", "00:00:00"),
           (B, "FR", "18:00:00"), (B, "HB", "10:00:00")]
    # The week holds the day's responses as well, and the mail sent to B at the next midnight.
    assert found == [(NEXT, *r) for r in day] + [(week[1], *r) for r in sorted([*day, (B, "SE", "00:00:00")])]
    assert exportable_windows(after).count() == 0
    assert after.filter("message IS NOT NULL").exceptAll(failed).count() == 0
    assert after.filter("export_started_at IS NOT NULL AND export_finished_at IS NOT NULL").count() == 18
    lines = {r.export: r.n for r in spark.read.text(files).groupBy("export").count().withColumnRenamed("count", "n").collect()}
    assert lines == {"2024-01-10_2024-01-11": 1, "2024-01-15_2024-01-16": 8, "2024-01-15_2024-01-22": 9}
    with pytest.raises(ValueError, match="ready"):
        export_ready_windows(feed, deliveries, directory, _contacts(spark, A), after, files, str(tmp_path / "again"), "2024-01-22")
    assert not path_exists(spark, str(tmp_path / "again"))


def _event(id_, at, landed, contact=A, type_="open"):
    return (id_, ts(at), type_, contact, "m1", "d1", None, ts(landed))


def _forward(id_, start, landed):
    return (id_, ts(start), "m1", "sent", schemas.FORWARD_TYPE, [("subscriber", B)], ts(landed))


def _corrections(spark, events, forwards):
    _, _, directory, _, _ = golden.frames(spark)
    return response_corrections(spark.createDataFrame(events, schemas.ACTIVITY_FEED),
                                spark.createDataFrame(forwards, schemas.DELIVERY_FEED), directory, _contacts(spark, A, B), DAY, NEXT)


def test_corrections_of_late_and_changed_landings(spark, tmp_path):
    in_time, late = "2024-01-16 01:59:59", "2024-01-16 02:00:00"
    events = [
        _event(1, "2024-01-15 09:00:00", in_time), _event(1, "2024-01-15 09:00:00", late),  # landed again: nothing changes
        _event(2, "2024-01-15 09:00:00", late), _event(3, "2024-01-15 09:00:00", late),  # equal report rows: two copies more
        _event(4, "2024-01-15 10:00:00", in_time, contact=None), _event(4, "2024-01-15 10:00:00", late),  # complete too late
        _event(5, "2024-01-16 10:00:00", "2024-01-16 11:00:00"),
        _event(6, "2024-01-14 10:00:00", "2024-01-19 00:00:00"),  # a day that was not asked for
    ]
    forwards = [
        _forward("moved", "2024-01-15 12:00:00", in_time), _forward("moved", "2024-01-15 13:00:00", late),
        _forward("next day", "2024-01-15 14:00:00", in_time), _forward("next day", "2024-01-16 14:00:00", "2024-01-18 00:00:00"),
        _forward("swap 1", "2024-01-15 20:00:00", in_time), _forward("swap 1", "2024-01-15 21:00:00", late),
        _forward("swap 2", "2024-01-15 21:00:00", in_time), _forward("swap 2", "2024-01-15 20:00:00", late),
    ]
    path = str(tmp_path / "corrections")
    rows = export_response_corrections(_corrections(spark, events, forwards), path).collect()
    assert sorted((r.day, r.action_type_code, r.action_date[11:], r.change, r.copies) for r in rows) == [
        (DAY, "FR", "12:00:00", "withdraw", 1), (DAY, "FR", "13:00:00", "add", 1),
        (DAY, "OP", "09:00:00", "add", 2), (DAY, "OP", "10:00:00", "add", 1), (NEXT, "FR", "14:00:00", "add", 1)]

    def lines():
        return sorted((str(r.day), r.value) for r in spark.read.text(path).collect())

    head = "|".join(CORRECTION_COLUMNS)
    assert len(lines()) == 7 and (str(DAY), f"{A}|||||Open|OP|2024-01-15 09:00:00|add|2") in lines()
    # The second day needs no correction any more: its file is replaced by one without rows.
    export_response_corrections(_corrections(spark, events, forwards[:2]), path)
    assert [v for d, v in lines() if d == str(NEXT)] == [head] and len(lines()) == 6


def test_no_late_landing_no_correction(spark, tmp_path):
    rows = _corrections(spark, [_event(1, "2024-01-15 09:00:00", "2024-01-15 10:00:00")],
                        [_forward("f", "2024-01-15 12:00:00", "2024-01-15 13:00:00")])
    assert export_response_corrections(rows, str(tmp_path / "corrections")).count() == 0
