"""Validation, deduplication and shaping of landed activity events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.ids import canonical_contact_id, is_empty_id, pack_id, packed_id_key, unpack_id

FEED_COLUMNS = [f.name for f in schemas.ACTIVITY_FEED.fields]
#: Landings that a task sorts at once take a few hundred MB.
LANDINGS_PER_TASK = 500_000


def reject_reason():
    """First reason an event cannot become a fact: missing contact, message or delivery id."""
    return (F.when(is_empty_id("contact_id"), F.lit("no_contact_id"))
            .when(is_empty_id("message_id"), F.lit("no_message_id"))
            .when(is_empty_id("delivery_id"), F.lit("no_delivery_id")))


def validate_activities(events: DataFrame) -> DataFrame:
    """Every row, repeats kept, with ``reject_reason`` (NULL when the ids are usable)."""
    return events.withColumn("reject_reason", reject_reason())


def landings_by_event(landings: DataFrame) -> DataFrame:
    """The landings of an event brought together.

    Landings are counted first: where the session's shuffle partitions would hold
    too many, there are more partitions, so a task's memory does not grow with the feed.
    """
    tasks = landings.count() // LANDINGS_PER_TASK + 1
    if tasks > int(landings.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return landings.repartition(tasks, "activity_id")
    return landings.repartition("activity_id")


def dedupe_activity_feed(feed: DataFrame) -> DataFrame:
    """One row per ``activity_id``: the copy that landed first.

    Ranking within the event id keeps the earliest landing.  Rows are brought
    together by id first: otherwise Spark would also sort every file split as it
    is read, whose rows take many times the memory of the compressed split.
    Copies with the same id and landing time are identical, so ties do not matter.
    """
    first = Window.partitionBy("activity_id").orderBy("landed_at")
    return (landings_by_event(feed).withColumn("_rank", F.row_number().over(first))
            .filter(F.col("_rank") == 1).drop("_rank"))


def first_acceptable(labeled: DataFrame, within: Sequence[str | Column] = ()) -> DataFrame:
    """One row per ``activity_id``: the first landing without a ``reason``, else the first.

    An event that first lands incomplete and later complete thus counts as
    accepted.  ``within`` names further keys, to choose once per event and key.
    """
    best = Window.partitionBy("activity_id", *within).orderBy(F.col("reason").isNotNull(), "landed_at")
    return (labeled.withColumn("_rank", F.row_number().over(best))
            .filter(F.col("_rank") == 1).drop("_rank"))


def directory_email_keys(directory: DataFrame) -> DataFrame:
    """Id keys of directory contacts whose email is usable (not NULL, '' or '0')."""
    return (directory.filter(~is_empty_id("email"))
            .select(packed_id_key("contact_id").alias("_ckey")))


def is_hard_bounce_type(col: str = "bounce_type"):
    """True for the hard bounce types; a NULL bounce type is not hard."""
    return F.coalesce(F.col(col).isin(schemas.HARD_BOUNCE_TYPES), F.lit(False))


def filter_hard_bounces(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Keep a bounce only if it is hard and its contact has an email in the directory.

    Only the bounce rows meet the directory, through a semi join on the id
    key; the other types pass without a shuffle.
    """
    bounces = events.filter((F.col("activity_type") == "bounce") & is_hard_bounce_type())
    kept = (bounces.withColumn("_ckey", packed_id_key("contact_id"))
            .join(directory_email_keys(directory), "_ckey", "left_semi")
            .drop("_ckey"))
    others = events.filter(~(F.col("activity_type") == "bounce"))
    return others.unionByName(kept)


def _own_reason():
    """First disqualifying reason a landing shows by itself, without the directory."""
    return (F.when(~F.col("activity_type").isin(schemas.ACTIVITY_TYPES), F.lit("not_ingested"))
            .when(reject_reason().isNotNull(), reject_reason())
            .when((F.col("activity_type") == "bounce") & ~is_hard_bounce_type(), F.lit("soft_bounce"))
            .when(F.year("activity_at") < 2000, F.lit("before_2000")))


def _without_email(bounces: DataFrame, directory: DataFrame) -> DataFrame:
    """Adds the reason ``no_email`` to usable hard bounces whose contact lacks a directory email."""
    emails = directory_email_keys(directory).distinct().withColumn("_has", F.lit(True))
    usable = F.col("reason").isNull() | (F.col("reason") == "before_2000")
    keyed = bounces.withColumn("_ckey", F.when(usable & (F.col("activity_type") == "bounce"), packed_id_key("contact_id")))
    return (keyed.join(emails, "_ckey", "left")
            .withColumn("reason", F.when(F.col("_ckey").isNotNull() & F.col("_has").isNull(), F.lit("no_email"))
                        .otherwise(F.col("reason")))
            .select(*bounces.columns))


def label_activities(deduped: DataFrame, directory: DataFrame) -> DataFrame:
    """Give every event its first disqualifying reason, or NULL when it becomes a fact.

    Reasons in order: ``not_ingested`` (type outside the five), the id checks,
    ``soft_bounce``, ``no_email`` (bounce whose contact lacks a directory email),
    ``before_2000``.  Only hard bounces are joined to the directory.
    """
    own = deduped.withColumn("reason", _own_reason())
    is_hard = F.coalesce(F.col("activity_type") == "bounce", F.lit(False)) & is_hard_bounce_type()
    return own.filter(~is_hard).unionByName(_without_email(own.filter(is_hard), directory))


def accepted_landings(landings: DataFrame, directory: DataFrame,
                      within: Sequence[str | Column] = ()) -> DataFrame:
    """The landing of every event that ``first_acceptable`` chooses, labeled like ``label_activities``.

    Landings are read and shuffled once: after they have met by event id, events
    that have a hard bounce among their landings are looked up in the directory,
    and the others are not moved again.
    """
    own = landings.withColumn("reason", _own_reason())
    is_hard = F.coalesce(F.col("activity_type") == "bounce", F.lit(False)) & is_hard_bounce_type()
    event = Window.partitionBy("activity_id", *within)
    marked = own.withColumn("_bounced", F.max(is_hard).over(event))
    plain = first_acceptable(marked.filter(~F.col("_bounced")), within)
    bounced = first_acceptable(_without_email(marked.filter(F.col("_bounced")), directory), within)
    return plain.unionByName(bounced).drop("_bounced")


def accepted_in_time_order(landings: DataFrame, directory: DataFrame, moved: DataFrame) -> DataFrame:
    """The accepted landings that ``accepted_landings`` chooses, each task with a stretch of time.

    ``moved`` holds the ids (``activity_id``) of events whose landings differ in
    time.  Only those are brought together by id; the landings of any other event
    meet in the stretch of their common time, so facts are shuffled once for both
    choosing and storing them.
    """
    same_time = landings
    changed = None
    if not moved.isEmpty():
        ids = moved.select(F.col("activity_id").alias("_moved"))
        is_moved = F.col("activity_id").eqNullSafe(F.col("_moved"))
        same_time = landings.join(ids, is_moved, "left_anti")
        changed = accepted_landings(landings.join(ids, is_moved, "left_semi"), directory)
    labeled = label_activities(same_time, directory)
    if changed is not None:
        labeled = labeled.unionByName(changed)
    event = Window.partitionBy("activity_at", "activity_id").orderBy("landed_at")
    ids = ["contact_id", "message_id", "delivery_id"]
    return (labeled.filter(F.col("reason").isNull()).drop("reason", "bounce_type")
            .withColumns({c: pack_id(c) for c in ids})
            .repartitionByRange("activity_at", "activity_id")
            .withColumn("_rank", F.row_number().over(event))
            .filter(F.col("_rank") == 1).drop("_rank")
            .withColumns({c: unpack_id(c) for c in ids}))


def attach_message_names(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``message_name`` by exact message id; NULL when none matches.

    The message table is a dimension; Spark broadcasts it when its measured
    size is below the broadcast threshold and shuffles otherwise.
    """
    names = messages.select("message_id", "message_name")
    return events.join(names, "message_id", "left").select(*events.columns, "message_name")


def shape_activity_facts(events: DataFrame) -> DataFrame:
    """One wide fact row per event: ``sent_at`` is the event time; an open sets
    the open counter and times, a click the click counter and times."""
    at = F.col("activity_at")
    is_open = F.col("activity_type") == "open"
    is_click = F.col("activity_type") == "click"
    passthrough = [c for c in events.columns
                   if c not in FEED_COLUMNS and c not in ("reject_reason", "reason")]
    return events.select(
        "activity_id",
        canonical_contact_id("contact_id").alias("contact_id"),
        "message_id", "delivery_id",
        at.alias("sent_at"),
        F.when(is_open, 1).otherwise(0).cast("bigint").alias("opened_count"),
        F.when(is_open, at).alias("opened_at_first"),
        F.when(is_open, at).alias("opened_at_last"),
        F.when(is_click, 1).otherwise(0).cast("bigint").alias("clicked_count"),
        F.when(is_click, at).alias("clicked_at_first"),
        F.when(is_click, at).alias("clicked_at_last"),
        "activity_type",
        *passthrough)


def with_month(df: DataFrame, ts_col: str) -> DataFrame:
    """Add the ``year`` and ``month`` partition columns of a timestamp column."""
    return (df.withColumn("year", F.year(ts_col).cast("int"))
            .withColumn("month", F.month(ts_col).cast("int")))


def to_fact_rows(accepted: DataFrame) -> DataFrame:
    """Shape accepted, named events into the stored activity-fact layout."""
    shaped = shape_activity_facts(accepted)
    facts = (shaped.withColumn("delivery_group_id", F.lit(None).cast("string"))
             .withColumn("delivery_group_name", F.lit(None).cast("string")))
    facts = with_month(facts, "sent_at")
    return facts.select(*[f.name for f in schemas.ACTIVITY_FACTS.fields])
