"""Contact enrichment: who is pending, what the directory says about them,
and how the stored contact dimension is merged.

Ids are compared on a key that ignores case and dashes.  Campaign
attribution is frozen when a contact is first stored: later merges change
only the email and the modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.ids import canonical_contact_id, is_empty_id, packed_id_key
from mailtrail.functions.literals import ts_lit
from mailtrail.functions.timestamps import parse_local_timestamp

CONTACT_COLUMNS = [f.name for f in schemas.CONTACTS.fields]


def _last_field(field_id: str):
    usable = F.filter(
        F.col("fields"),
        lambda f: (f["field_id"] == field_id) & f["content"].isNotNull() & (f["content"] != ""))
    return F.coalesce(F.try_element_at(usable, F.lit(-1))["content"], F.lit(""))


def pivot_contact_fields(directory: DataFrame) -> DataFrame:
    """Campaign code, cell code and run-date text from the custom-field list.

    For each field the last entry with usable content (not NULL, not '')
    wins; without one the value is ''.  Runs per row with higher-order array
    functions, so it needs no shuffle.
    """
    return directory.select(
        "contact_id", "email",
        _last_field(schemas.CAMPAIGN_FIELD).alias("campaign_cd"),
        _last_field(schemas.CELL_FIELD).alias("cell_cd"),
        _last_field(schemas.RUNDATE_FIELD).alias("rundate_text"))


def stored_email_keys(contacts: DataFrame) -> DataFrame:
    """Keys of stored contacts that have an email (tombstones and '' included)."""
    return contacts.filter(F.col("contact_email").isNotNull()).select(
        packed_id_key("contact_id").alias("_ckey"))


def without_stored_email(ids: DataFrame, contacts: DataFrame) -> DataFrame:
    """Ids (column ``contact_id``) with no stored contact carrying an email."""
    return (ids.withColumn("_ckey", packed_id_key("contact_id"))
            .join(stored_email_keys(contacts), "_ckey", "left_anti")
            .drop("_ckey"))


def fact_contact_ids(facts: DataFrame) -> DataFrame:
    """Distinct non-empty contact ids of a fact table, in canonical form."""
    return (facts.filter(F.col("contact_id").isNotNull())
            .select(canonical_contact_id("contact_id").alias("contact_id"))
            .distinct())


def missing_contacts(facts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct fact contact ids that have no stored email."""
    return without_stored_email(fact_contact_ids(facts), contacts)


def pending_contacts(activity_facts: DataFrame, delivery_facts: DataFrame,
                     contacts: DataFrame) -> DataFrame:
    """Contact ids seen in either fact table that the contact table lacks.

    Both id lists are unioned and made distinct once, then one anti join
    against the stored emails gives the enrichment work list.
    """
    ids = (activity_facts.select("contact_id")
           .unionByName(delivery_facts.select("contact_id"))
           .filter(F.col("contact_id").isNotNull())
           .select(canonical_contact_id("contact_id").alias("contact_id"))
           .distinct())
    return without_stored_email(ids, contacts)


def directory_attributes(directory: DataFrame) -> DataFrame:
    """Email and campaign attributes of every directory contact, run date parsed."""
    return pivot_contact_fields(directory).select(
        canonical_contact_id("contact_id").alias("contact_id"), "email", "campaign_cd",
        "cell_cd", parse_local_timestamp("rundate_text").alias("rundate"))


def resolve_contacts(pending: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory email and attributes for the pending ids the directory holds.
    Extra pending columns (such as ``as_of``) are carried along."""
    extra = [c for c in pending.columns if c != "contact_id"]
    keys = pending.select(packed_id_key("contact_id").alias("_ckey"), *extra)
    attrs = directory_attributes(directory).withColumn("_ckey", packed_id_key("contact_id"))
    return attrs.join(keys, "_ckey", "inner").drop("_ckey")


def tombstone_unresolved(pending: DataFrame, directory: DataFrame) -> DataFrame:
    """Pending ids the directory lacks, with the email ``NOT FOUND``."""
    dir_keys = directory.select(packed_id_key("contact_id").alias("_ckey"))
    extra = [c for c in pending.columns if c != "contact_id"]
    return (pending.withColumn("_ckey", packed_id_key("contact_id"))
            .join(dir_keys, "_ckey", "left_anti")
            .select("contact_id", F.lit(schemas.NOT_FOUND).alias("contact_email"), *extra))


def contact_changes(resolved: DataFrame, tombstones: DataFrame) -> DataFrame:
    """One change row per id: directory values, or a tombstone without attributes.
    Extra columns (such as a per-row ``as_of``) are carried along."""
    base = {"contact_id", "email", "campaign_cd", "cell_cd", "rundate", "contact_email"}
    found = resolved.select("contact_id", F.col("email").alias("contact_email"),
                            "campaign_cd", "cell_cd", "rundate",
                            *[c for c in resolved.columns if c not in base])
    missing = tombstones.select(
        "contact_id", "contact_email", F.lit(None).cast("string").alias("campaign_cd"),
        F.lit(None).cast("string").alias("cell_cd"),
        F.lit(None).cast("timestamp_ntz").alias("rundate"),
        *[c for c in tombstones.columns if c not in base])
    return found.unionByName(missing)


def one_change_per_key(changes: DataFrame, as_of=None) -> DataFrame:
    """Changes reduced to one per id key (the lowest id text wins), with the
    time they take effect: ``as_of``, or the changes' own ``as_of`` column."""
    when_col = F.col("as_of") if as_of is None else ts_lit(as_of)
    keyed = changes.select(
        packed_id_key("contact_id").alias("_ckey"),
        F.struct("contact_id", "contact_email", "campaign_cd", "cell_cd",
                 F.col("rundate").cast("timestamp_ntz").alias("rundate"),
                 when_col.cast("timestamp_ntz").alias("as_of")).alias("_c"))
    return keyed.groupBy("_ckey").agg(F.min_by("_c", "_c.contact_id").alias("_c"))


def new_contact_rows(one: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Contact rows for the changes whose key is not stored: email (NULL becomes
    ''), campaign attributes, zero bounce counts, ``valid = 'Y'`` and
    ``added_at`` the change time; every other column NULL."""
    new = one.join(stored_keys, "_ckey", "left_anti")
    values = {f.name: F.lit(None).cast(f.dataType) for f in schemas.CONTACTS.fields}
    values.update({
        "contact_id": F.col("_c.contact_id"),
        "contact_email": F.coalesce("_c.contact_email", F.lit("")),
        "campaign_cd": F.col("_c.campaign_cd"),
        "cell_cd": F.col("_c.cell_cd"),
        "rundate": F.col("_c.rundate"),
        "soft_bounce_count": F.lit(0).cast("bigint"),
        "hard_bounce_count": F.lit(0).cast("bigint"),
        "valid": F.lit("Y"),
        "added_at": F.col("_c.as_of"),
    })
    return new.select(*[values[c].alias(c) for c in CONTACT_COLUMNS])


def merge_contacts(contacts: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Apply contact changes to the stored dimension.

    A new id is inserted (see ``new_contact_rows``).  A known id keeps every
    column except ``contact_email``, which takes the change's email (NULL
    becomes ''), and ``modified_at``.  When ``as_of`` is None each change row
    carries its own ``as_of`` column (a replay of several days).  The stored
    table meets the changes through a left join, so when the changes are
    small Spark broadcasts them and the stored rows are not shuffled.
    """
    one = one_change_per_key(changes, as_of)
    stored = contacts.withColumn("_ckey", packed_id_key("contact_id"))
    hit = F.col("_c").isNotNull()
    updated = stored.join(one, "_ckey", "left").select(*[
        F.when(hit, F.coalesce("_c.contact_email", F.lit(""))).otherwise(F.col(c)).alias(c)
        if c == "contact_email" else
        F.when(hit, F.col("_c.as_of")).otherwise(F.col(c)).alias(c)
        if c == "modified_at" else F.col(c)
        for c in CONTACT_COLUMNS])
    return updated.unionByName(new_contact_rows(one, stored.select("_ckey")))


def insert_new_contacts(contacts: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """The stored table plus a new row for every change whose id it lacks.

    The insert-only half of ``merge_contacts``: stored rows pass through
    untouched (a union, no join of the stored rows); only the stored id keys
    meet the changes.
    """
    keys = contacts.select(packed_id_key("contact_id").alias("_ckey"))
    return contacts.select(*CONTACT_COLUMNS).unionByName(
        new_contact_rows(one_change_per_key(changes, as_of), keys))


def flag_has_email(contacts: DataFrame) -> DataFrame:
    """``has_email``: email not NULL, '' or '0'; ``is_resolved``: has one and it
    is not the ``NOT FOUND`` tombstone."""
    has = ~is_empty_id("contact_email")
    return contacts.select(
        "contact_id", has.alias("has_email"),
        (has & (F.col("contact_email") != schemas.NOT_FOUND)).alias("is_resolved"))


def campaign_attribution_drift(contacts: DataFrame, directory: DataFrame) -> DataFrame:
    """Stored contacts whose frozen campaign or cell code differs from what the
    directory says now (exact text; a stored NULL counts as '').

    One row per stored contact held by the directory: its id as stored, the
    stored and current campaign and cell codes, and which of them changed.
    Both sides are keyed once and meet in one equi-join.
    """
    current = directory_attributes(directory).select(
        packed_id_key("contact_id").alias("_ckey"), F.col("campaign_cd").alias("directory_campaign_cd"),
        F.col("cell_cd").alias("directory_cell_cd"))
    stored = contacts.select(packed_id_key("contact_id").alias("_ckey"), "contact_id",
                             F.coalesce("campaign_cd", F.lit("")).alias("stored_campaign_cd"),
                             F.coalesce("cell_cd", F.lit("")).alias("stored_cell_cd"))
    j = stored.join(current, "_ckey", "inner")
    campaign_changed = F.col("stored_campaign_cd") != F.col("directory_campaign_cd")
    cell_changed = F.col("stored_cell_cd") != F.col("directory_cell_cd")
    return (j.filter(campaign_changed | cell_changed)
            .select("contact_id", "stored_campaign_cd", "directory_campaign_cd",
                    "stored_cell_cd", "directory_cell_cd",
                    campaign_changed.alias("campaign_changed"),
                    cell_changed.alias("cell_changed")))
