"""Contact enrichment: find ids the contact table lacks, look them up in the
directory or tombstone them, and write the merged table as a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailtrail.operators.contacts import (contact_changes, insert_new_contacts,
                                          pending_contacts, resolve_contacts,
                                          tombstone_unresolved)
from mailtrail.sources.sinks import write_snapshot


def enriched_contacts(activity_facts: DataFrame, delivery_facts: DataFrame,
                      contacts: DataFrame, directory: DataFrame, as_of) -> DataFrame:
    """The contact table after adding every pending id once: directory email and
    attributes when found, ``NOT FOUND`` otherwise.  Existing rows are kept as
    they are, so the stored table is only unioned, never joined row by row."""
    pending = pending_contacts(activity_facts, delivery_facts, contacts)
    changes = contact_changes(resolve_contacts(pending, directory),
                              tombstone_unresolved(pending, directory))
    return insert_new_contacts(contacts, changes, as_of)


def enrich_contacts(activity_facts: DataFrame, delivery_facts: DataFrame,
                    contacts: DataFrame, directory: DataFrame, as_of,
                    snapshot_path: str) -> DataFrame:
    """Write the enriched contact table to a new snapshot and return it read back."""
    merged = enriched_contacts(activity_facts, delivery_facts, contacts, directory, as_of)
    write_snapshot(merged, snapshot_path)
    return contacts.sparkSession.read.schema(contacts.schema).parquet(snapshot_path)
