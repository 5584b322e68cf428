"""Edge rows of the nested feeds, built in the tests (all ids are made up)."""

from __future__ import annotations

import datetime as dt

from mailtrail import schemas
from mailtrail.operators.contacts import pivot_contact_fields
from mailtrail.operators.deliveries import explode_recipients, merge_deliveries

T = dt.datetime(2024, 2, 1, 10)
HEX = "0f8ba0334932ab71f70fa3d826d4fed4"
DASHED = "0f8ba033-4932-ab71-f70f-a3d826d4fed4"


def test_explode_recipients_edges(spark):
    rows = [
        ("d1", T, "m", "sent", "forwardtoafriend",
         [("list", "l"), ("subscriber", HEX.upper()), ("contact", DASHED), ("subscriber", ""),
          ("Subscriber", DASHED), ("subscriber", None)], T),
        ("d2", T, "m", "sent", "forwardtoafriend", [], T),
        ("d3", T, "m", "sent", "forwardtoafriend", None, T),
        ("d4", T, "m", "sent", "forwardtoafriend", [("segment", "s")], T),
    ]
    df = spark.createDataFrame(rows, schemas.DELIVERY_FEED)
    got = sorted((r.delivery_id, r.recipient_pos, r.contact_id)
                 for r in explode_recipients(df).collect())
    assert got == [("d1", 2, DASHED), ("d1", 4, ""), ("d1", 6, None)]


def test_merge_takes_first_values_and_last_start(spark):
    later = T + dt.timedelta(hours=5)
    rows = [
        ("d1", T, "m1", "sending", "forwardtoafriend", [("subscriber", DASHED)], T),
        ("d1", T + dt.timedelta(hours=1), "m1", "sent", "forwardtoafriend",
         [("subscriber", HEX.upper()), ("subscriber", HEX)], later),
        ("d1", None, "m2", "error", "forwardtoafriend", [("subscriber", "")], later),
    ]
    merged = merge_deliveries(explode_recipients(spark.createDataFrame(rows, schemas.DELIVERY_FEED)))
    assert [tuple(r) for r in merged.collect()] == [
        ("d1", DASHED, T + dt.timedelta(hours=1), "m1", "sending", "forwardtoafriend")]


def test_pivot_contact_field_edges(spark):
    c, cell, run = schemas.CAMPAIGN_FIELD, schemas.CELL_FIELD, schemas.RUNDATE_FIELD
    rows = [
        ("a", "a@example.com", [(c, "OLD"), (c, " new "), (c, ""), (c, None), (cell, "0"),
                                ("other", "x")]),
        ("b", None, None),
        ("c", "", []),
        ("d", "d@example.com", [(run, "n/a"), (c.upper(), "UPPER-ID")]),
    ]
    got = {r.contact_id: tuple(r)[1:] for r in pivot_contact_fields(
        spark.createDataFrame(rows, schemas.CONTACT_DIRECTORY)).collect()}
    assert got == {
        "a": ("a@example.com", " new ", "0", ""),
        "b": (None, "", "", ""),
        "c": ("", "", "", ""),
        "d": ("d@example.com", "", "", "n/a"),
    }
