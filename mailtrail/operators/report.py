"""The response report: activity and forward responses of stored contacts.

Both fact sides are reduced to ``(contact key, type, action time)`` rows,
unioned, and joined to the contact table once.  The join is an inner
equi-join on the id key; a contact holding a large share of the responses is
split across tasks by adaptive skew-join handling, and a small contact table
is broadcast once Spark has measured it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.actions import action_code, action_desc
from mailtrail.functions.formatting import format_ts, pipe_line, text_or_empty
from mailtrail.functions.ids import packed_id_key
from mailtrail.operators.windows import filter_window, prune_months

REPORT_HEADER = "|".join(schemas.REPORT_COLUMNS)


def activity_actions(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Activity facts of ``[start, end)`` as ``(contact_id, type, action_at)``."""
    rows = filter_window(prune_months(facts, start, end), "sent_at", start, end, "half_open")
    return rows.select("contact_id", F.col("activity_type").alias("type"),
                       F.col("sent_at").alias("action_at"))


def forward_actions(deliveries: DataFrame, start=None, end=None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Merged forward deliveries of ``[start, end)`` as ``(contact_id, type, action_at)``,
    after the columns named in ``keep``."""
    rows = filter_window(prune_months(deliveries, start, end), "start", start, end, "half_open")
    return rows.select(*keep, "contact_id", F.lit(schemas.FORWARD_TYPE).alias("type"),
                       F.col("start").alias("action_at"))


def report_actions(facts: DataFrame, deliveries: DataFrame, start=None, end=None) -> DataFrame:
    """Activity and forward actions of the window in one frame."""
    return activity_actions(facts, start, end).unionByName(
        forward_actions(deliveries, start, end))


def responses_for(actions: DataFrame, contacts: DataFrame, clock: str = "24h") -> DataFrame:
    """Join actions to stored contacts and render the eight report columns.
    Columns of ``actions`` besides the three action columns are kept in front."""
    extra = [c for c in actions.columns if c not in ("contact_id", "type", "action_at")]
    stored = contacts.select(packed_id_key("contact_id").alias("_ckey"),
                             F.col("contact_id").alias("_cid"), "contact_email",
                             "campaign_cd", "cell_cd", "rundate")
    joined = actions.withColumn("_ckey", packed_id_key("contact_id")).drop("contact_id").join(
        stored, "_ckey", "inner")
    return joined.select(
        *extra,
        text_or_empty("_cid").alias("contact_id"),
        text_or_empty("contact_email").alias("contact_email"),
        text_or_empty("campaign_cd").alias("campaign_cd"),
        text_or_empty("cell_cd").alias("cell_cd"),
        format_ts("rundate", clock).alias("rundate"),
        text_or_empty(action_desc("type")).alias("action_type_desc"),
        text_or_empty(action_code("type")).alias("action_type_code"),
        format_ts("action_at", clock).alias("action_date"))


def activity_responses(facts: DataFrame, contacts: DataFrame, start=None, end=None,
                       clock: str = "24h") -> DataFrame:
    """Activity facts of the window joined to stored contacts, duplicates kept."""
    return responses_for(activity_actions(facts, start, end), contacts, clock)


def forward_responses(deliveries: DataFrame, contacts: DataFrame, start=None, end=None,
                      clock: str = "24h") -> DataFrame:
    """Forward deliveries of the window joined to stored contacts as ``FR`` rows."""
    return responses_for(forward_actions(deliveries, start, end), contacts, clock)


def response_report(facts: DataFrame, deliveries: DataFrame, contacts: DataFrame,
                    start=None, end=None, clock: str = "24h") -> DataFrame:
    """Every activity and forward response of the window for stored contacts."""
    return responses_for(report_actions(facts, deliveries, start, end), contacts, clock)


def hard_bounce_responses(contacts: DataFrame, clock: str = "24h") -> DataFrame:
    """An ``HB`` response per stored contact with a positive hard-bounce count,
    dated by its last hard bounce."""
    rows = contacts.filter(F.col("hard_bounce_count") > 0)
    return rows.select(
        text_or_empty("contact_id").alias("contact_id"),
        text_or_empty("contact_email").alias("contact_email"),
        text_or_empty("campaign_cd").alias("campaign_cd"),
        text_or_empty("cell_cd").alias("cell_cd"),
        format_ts("rundate", clock).alias("rundate"),
        F.lit("Hard Bounce").alias("action_type_desc"),
        F.lit("HB").alias("action_type_code"),
        format_ts("hard_bounce_last_date", clock).alias("action_date"))


def format_response_lines(report: DataFrame) -> DataFrame:
    """One ``line`` per report row: the eight fields joined by '|', a field holding
    '|' or '"' wrapped in double quotes with inner quotes doubled."""
    return report.select(pipe_line(schemas.REPORT_COLUMNS).alias("line"))


def decode_types(types: DataFrame, type_col: str = "type") -> DataFrame:
    """Response code and description of each type; NULL for unknown types."""
    return types.select(type_col, action_code(type_col).alias("action_type_code"),
                        action_desc(type_col).alias("action_type_desc"))
