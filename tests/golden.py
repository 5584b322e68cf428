"""A hand-worked day of feeds, small enough to check every rule by eye.

All ids, addresses and names are made up for the tests.  Contact A has
opens, a click and a repeated landing; B has one hard and one soft bounce;
C unsubscribes and bounces but is missing from the directory; one event
lacks a contact, one has the empty message id '0', one falls on the end
boundary.  A forward delivery reaches B and A.
"""

from __future__ import annotations

import datetime as dt

from mailtrail import schemas

A = "aaaaaaaa-0000-4000-8000-00000000000a"
B = "bbbbbbbb-0000-4000-8000-00000000000b"
C = "cccccccc-0000-4000-8000-00000000000c"
A_BARE_UPPER = A.replace("-", "").upper()
CAMPAIGN, CELL, RUNDATE = schemas.CAMPAIGN_FIELD, schemas.CELL_FIELD, schemas.RUNDATE_FIELD


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def activity_rows():
    day = "2024-01-15 "
    rows = [
        (1, day + "00:00:00", "send", A, "m1", "d1", None),
        (2, day + "09:30:00", "open", A, "m1", "d1", None),
        (3, day + "15:04:05", "open", A_BARE_UPPER, "m1", "d1", None),
        (4, day + "15:05:00", "click", A, "m1", "d1", None),
        (5, day + "10:00:00", "bounce", B, "m1", "d1", "conn_perm"),
        (6, day + "10:01:00", "bounce", B, "m1", "d1", "soft"),
        (7, day + "11:00:00", "unsubscribe", C, "m1", "d1", None),
        (8, day + "11:01:00", "bounce", C, "m1", "d1", "sub_perm"),
        (9, day + "12:00:00", "open", None, "m1", "d1", None),
        (10, day + "12:01:00", "open", A, "0", "d1", None),
        (11, "2024-01-16 00:00:00", "send", B, "m1", "d1", None),
    ]
    out = [(i, ts(at), t, c, m, d, b, ts(at) + dt.timedelta(hours=1))
           for i, at, t, c, m, d, b in rows]
    # Event 2 lands a second time, later, after a re-read of the vendor page.
    first = out[1]
    out.append(first[:7] + (first[7] + dt.timedelta(hours=5),))
    return out


def directory_rows():
    return [
        (A, "a@example.com", [(CAMPAIGN, "OLD"), (CAMPAIGN, "CMP1"), (CELL, "0"),
                              (RUNDATE, "2024-01-10 13:00:00")]),
        (B, "b@example.com", [(CAMPAIGN, "")]),
    ]


def delivery_rows():
    return [("f1", ts("2024-01-15 18:00:00"), "m1", "sent", "forwardtoafriend",
             [("list", "l1"), ("subscriber", B), ("subscriber", A)],
             ts("2024-01-15 19:00:00"))]


def frames(spark):
    """(activity_feed, delivery_feed, contact_directory, messages, empty contacts)."""
    return (spark.createDataFrame(activity_rows(), schemas.ACTIVITY_FEED),
            spark.createDataFrame(delivery_rows(), schemas.DELIVERY_FEED),
            spark.createDataFrame(directory_rows(), schemas.CONTACT_DIRECTORY),
            spark.createDataFrame([("m1", "Offer")], schemas.MESSAGES),
            spark.createDataFrame([], schemas.CONTACTS))


EXPECTED_REPORT = [
    (A, "a@example.com", "CMP1", "0", "2024-01-10 13:00:00", "Sent", "SE", "2024-01-15 00:00:00"),
    (A, "a@example.com", "CMP1", "0", "2024-01-10 13:00:00", "Open", "OP", "2024-01-15 09:30:00"),
    (A, "a@example.com", "CMP1", "0", "2024-01-10 13:00:00", "Open", "OP", "2024-01-15 15:04:05"),
    (A, "a@example.com", "CMP1", "0", "2024-01-10 13:00:00", "Click", "CL", "2024-01-15 15:05:00"),
    (B, "b@example.com", "", "", "", "Hard Bounce", "HB", "2024-01-15 10:00:00"),
    (C, "NOT FOUND", "", "", "", "Opt Out", "OO", "2024-01-15 11:00:00"),
    (B, "b@example.com", "", "", "", "Forward", "FR", "2024-01-15 18:00:00"),
    (A, "a@example.com", "CMP1", "0", "2024-01-10 13:00:00", "Forward", "FR", "2024-01-15 18:00:00"),
]
