"""Forward-to-a-friend deliveries: recipient expansion and landing merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.ids import canonical_contact_id
from mailtrail.operators.merge import upsert

DELIVERY_COLUMNS = ["delivery_id", "start", "message_id", "status", "type", "landed_at"]


def explode_recipients(deliveries: DataFrame) -> DataFrame:
    """One row per recipient entry of type ``subscriber``, with its 1-based
    position; the id is lower-cased and 32 bare hex digits get dashes.
    A NULL or empty list yields no rows."""
    cols = [c for c in DELIVERY_COLUMNS if c in deliveries.columns]
    exploded = deliveries.select(*cols, F.posexplode("recipients").alias("_pos", "_r"))
    return (exploded.filter(F.col("_r.type") == "subscriber")
            .select(*cols, (F.col("_pos") + 1).cast("int").alias("recipient_pos"),
                    canonical_contact_id(F.col("_r.id")).alias("contact_id")))


def merge_deliveries(recipients: DataFrame, first_recipient_only: bool = False,
                     within: Sequence[str] = ()) -> DataFrame:
    """One row per delivery and recipient contact across repeated landings.

    Rows are ordered by ``landed_at`` then recipient position: ``start`` comes
    from the last row (even if NULL); message, status and type from the first.
    With ``first_recipient_only`` the key is the delivery alone and the
    contact is taken from the first row too.  ``within`` names further key
    columns, such as a period in which landings merge; they come first.
    """
    rows = recipients.filter(F.col("contact_id") != "")
    keys = [*within, "delivery_id"] if first_recipient_only else [*within, "delivery_id", "contact_id"]
    cols = ["start", "message_id", "status", "type"]
    if first_recipient_only:
        cols = ["contact_id"] + cols
    merged = upsert(None, rows.select(*keys, *cols, "landed_at", "recipient_pos"),
                    keys, ["landed_at", "recipient_pos"], {"start": "overwrite"})
    return merged.select(*within, "delivery_id", "contact_id", "start", "message_id", "status", "type")
