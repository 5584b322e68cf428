"""Contacts that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.ids import canonical_id, id_key, is_empty_id
from mailtrail.operators.components import components
from mailtrail.session import computed_once


def _shared_key(kind: str, value: Column, *nothing: str) -> Column:
    """A text that two contacts share if they share the value; NULL for values that say nothing."""
    return F.when(~value.isin("", "0", *nothing), F.concat(F.lit(f"{kind}:"), value))


def same_person(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every contact with its ``person_id``, the smallest contact id of the person,
    and the number of the person's ``contacts``.

    Contacts are one person if they ever had the same email address or
    customer number, also over several steps.  A contact is linked to the
    smallest contact with the same value, not to all of them, so a value shared
    by very many contacts adds one link for each.  Most values belong to one
    contact alone; they drop out before the search for groups.
    """
    records = contacts.select("contact_id", F.col("contact_email").alias("email"), "customer_number").unionByName(
        updates.select("contact_id", "email", "customer_number"))
    records = records.filter(~is_empty_id(id_key("contact_id"))).select(
        F.coalesce(canonical_id("contact_id"), id_key("contact_id")).alias("contact_id"),
        F.array_compact(F.array(_shared_key("email", F.lower(F.trim("email")), "not found"),
                                _shared_key("number", F.trim("customer_number")))).alias("keys"))
    known = records.select("contact_id", F.explode("keys").alias("key"))
    least, largest = F.min("contact_id").alias("least"), F.max("contact_id").alias("largest")
    # Kept before the join, so that Spark can split a value with very many contacts.
    shared = computed_once(known.groupBy("key").agg(least, largest).where("least < largest").select("key", "least"))
    people = components(known.join(shared, "key").select(F.col("contact_id").alias("a"), F.col("least").alias("b")))
    found = (records.select("contact_id").distinct()
             .join(people, F.col("contact_id") == F.col("node"), "left")
             .select("contact_id", F.coalesce("component", "contact_id").alias("person_id")))
    sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("contacts"))
    return found.join(sizes, "person_id").select("contact_id", "person_id", "contacts")
