"""Fixed schemas of the landed feeds, the stored tables and the outputs.

Feeds are always read with these schemas; nothing is inferred.  Timestamps are
``timestamp_ntz``: local wall time with second precision, as the vendor feeds
deliver it.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECIPIENT = _struct(("type", S), ("id", S))
FIELD = _struct(("field_id", S), ("content", S))

ACTIVITY_FEED = _struct(
    ("activity_id", L), ("activity_at", TS), ("activity_type", S), ("contact_id", S),
    ("message_id", S), ("delivery_id", S), ("bounce_type", S), ("landed_at", TS))

DELIVERY_FEED = _struct(
    ("delivery_id", S), ("start", TS), ("message_id", S), ("status", S), ("type", S),
    ("recipients", T.ArrayType(RECIPIENT)), ("landed_at", TS))

CONTACT_DIRECTORY = _struct(("contact_id", S), ("email", S), ("fields", T.ArrayType(FIELD)))

MESSAGES = _struct(("message_id", S), ("message_name", S))

CONTACTS = _struct(
    ("contact_id", S), ("contact_email", S), ("campaign_cd", S), ("cell_cd", S), ("rundate", TS),
    ("first_name", S), ("last_name", S), ("status", S), ("msg_pref", S), ("source", S),
    ("custom_source", S), ("created_at", TS), ("soft_bounce_count", L),
    ("soft_bounce_last_date", TS), ("hard_bounce_count", L), ("hard_bounce_last_date", TS),
    ("valid", S), ("customer_number", S), ("added_at", TS), ("modified_at", TS))

CONTACT_UPDATES = _struct(
    ("update_id", L), ("contact_id", S), ("email", S), ("customer_number", S), ("campaign_cd", S),
    ("cell_cd", S), ("updated_at", TS))

RUN_LOG = _struct(
    ("run_id", L), ("feed", S), ("type", S), ("window_from", D), ("window_to", D),
    ("last_event_at", TS), ("total", L), ("message", S), ("started_at", TS),
    ("modified_at", TS), ("finished_at", TS), ("export_started_at", TS),
    ("export_finished_at", TS))

RUN_REQUESTS = _struct(
    ("request_id", L), ("feed", S), ("type", S), ("window_from", S), ("window_to", S),
    ("requested_at", TS))

# Stored activity facts, one row per accepted event, partitioned by year and month.
ACTIVITY_FACTS = _struct(
    ("activity_id", L), ("contact_id", S), ("message_id", S), ("message_name", S),
    ("delivery_id", S), ("delivery_group_id", S), ("delivery_group_name", S), ("sent_at", TS),
    ("opened_count", L), ("opened_at_first", TS), ("opened_at_last", TS), ("clicked_count", L),
    ("clicked_at_first", TS), ("clicked_at_last", TS), ("activity_type", S), ("year", I),
    ("month", I))

# Stored forward deliveries, one row per delivery and recipient contact.
DELIVERY_FACTS = _struct(
    ("delivery_id", S), ("contact_id", S), ("start", TS), ("message_id", S), ("status", S),
    ("type", S), ("year", I), ("month", I))

REPORT_COLUMNS = ["contact_id", "contact_email", "campaign_cd", "cell_cd", "rundate",
                  "action_type_desc", "action_type_code", "action_date"]

TABLES = {
    "activity_feed": ACTIVITY_FEED,
    "delivery_feed": DELIVERY_FEED,
    "contact_directory": CONTACT_DIRECTORY,
    "messages": MESSAGES,
    "contacts": CONTACTS,
    "contact_updates": CONTACT_UPDATES,
    "run_log": RUN_LOG,
    "run_requests": RUN_REQUESTS,
}

# The activity types the ingest accepts, and the delivery type that carries forwards.
ACTIVITY_TYPES = ["send", "open", "click", "bounce", "unsubscribe"]
FORWARD_TYPE = "forwardtoafriend"
ALL_FEED_TYPES = ACTIVITY_TYPES + [FORWARD_TYPE]
# Bounce types that count as hard bounces.
HARD_BOUNCE_TYPES = ["conn_perm", "sub_perm", "content_perm"]
# Custom-field ids of the campaign code, cell code and run date in the contact directory.
CAMPAIGN_FIELD = "5e0a91c20000000000000000000000a10c01"
CELL_FIELD = "5e0a91c20000000000000000000000a10c02"
RUNDATE_FIELD = "5e0a91c20000000000000000000000a10c03"
# Email given to contacts the directory does not hold.
NOT_FOUND = "NOT FOUND"
