"""What is stored about a contact: answering requests for it, and erasing it.

Ids are compared without case and dashes, as everywhere.  The stored tables are
passed by name, so both jobs cover whatever a team keeps: facts, forwards, the
contact table, rejected events.  Neither changes the tables it reads.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.ids import canonical_contact_id, id_key
from mailtrail.session import computed_once
from mailtrail.sources.sinks import new_folder


def _keys(ids: DataFrame) -> DataFrame:
    return ids.select(id_key("contact_id").alias("_ckey")).filter("_ckey IS NOT NULL").distinct()


def contact_records(tables: Mapping[str, tuple[DataFrame, str]], ids: DataFrame) -> DataFrame:
    """Every stored row of the contacts in ``ids``, one row each.

    ``tables`` maps a table's name to the table and its time column, which becomes
    ``record_at``.  ``record`` is a JSON object of all columns as text, in which a
    missing value is ``null`` and an empty one ``""``.
    """
    keys, out = _keys(ids), None
    for name, (table, time_col) in tables.items():
        whole = F.struct(*[F.col(c).cast("string").alias(c) for c in table.columns])
        asked = table.withColumn("_ckey", id_key("contact_id")).join(keys, "_ckey", "left_semi")
        rows = asked.select(
            canonical_contact_id("contact_id").alias("contact_id"),
            F.lit(name).alias("table_name"), F.col(time_col).cast("timestamp_ntz").alias("record_at"),
            F.to_json(whole, {"ignoreNullFields": "false"}).alias("record"))
        out = rows if out is None else out.unionByName(rows)
    return out


def _folder_name(contact: str) -> str:
    """``contact=<id>``, written as Spark names partitions, so that it can read them as such."""
    special = r'[\x01-\x1f"#%\'*/:=?\\\x7f{}\[\]^]'
    return "contact=" + (re.sub(special, lambda m: f"%{ord(m[0]):02X}", contact) or "__HIVE_DEFAULT_PARTITION__")


def _contact_files(folder: str):
    """What a task does with its ``contact, line`` rows, sorted by contact: a file for each contact."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        part, files = TaskContext.get().partitionId(), 0
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for contact, records in groupby(rows, itemgetter(0)):
            own = f"{root}/{_folder_name(contact)}"
            store.create_dir(own)
            with store.open_output_stream(f"{own}/part-{part:05d}.txt", buffer_size=1 << 16) as file:
                for _, line in records:
                    file.write(line.encode() + b"\n")
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    return write


def write_contact_records(records: DataFrame, path: str) -> DataFrame:
    """Write one file per contact into a new folder, and return the records.

    Each contact has its own folder ``contact=<id>``, whose file holds one JSON
    object per record: the table's name and the record.  Rows of a contact are
    brought together, but where a contact fills more than a partition, such as an
    inbox that gets every mail, Spark splits it, and its folder has several files.

    There are as many files as contacts.  So tasks write them in place through
    Arrow, which must know the store, and no file is moved when the job ends.  A
    task that runs again writes the same files again.
    """
    folder = new_folder(records.sparkSession, path)
    rows = computed_once(records)
    line = F.concat(F.lit('{"table":"'), "table_name", F.lit('","record":'), "record", F.lit("}"))
    (rows.select(F.col("contact_id").alias("contact"), "table_name", "record_at", line.alias("line"))
     .hint("rebalance", "contact").sortWithinPartitions("contact", "table_name", "record_at")
     .select("contact", "line").mapInArrow(_contact_files(folder), "files bigint").agg(F.sum("files")).collect())
    return rows


def erase_contacts(tables: Mapping[str, DataFrame], ids: DataFrame, root: str) -> DataFrame:
    """Write every table without the rows of the contacts in ``ids`` to ``<root>/<name>``.

    Returned are the rows removed and kept per table and month; tables without
    ``year`` and ``month`` give one row.  Rows without a contact are kept.

    The tables given stay as they are.  The contacts are gone for good once readers
    use the new folders and the old ones are deleted, which is left to their owner.
    """
    keys, out = _keys(ids), None
    for name, table in tables.items():
        months = [c for c in ("year", "month") if c in table.columns]
        path = os.path.join(root, name)
        kept = table.withColumn("_ckey", id_key("contact_id")).join(keys, "_ckey", "left_anti").select(*table.columns)
        if months:  # stretches of a month per task, so that a month has few files
            time_col = next(f.name for f in table.schema.fields if f.dataType.typeName() == "timestamp_ntz")
            kept = kept.repartitionByRange(*months, time_col).sortWithinPartitions(*months, time_col)
        kept.write.mode("errorifexists").option("compression", "zstd").partitionBy(*months).parquet(path)
        left = table.sparkSession.read.schema(table.schema).parquet(path)
        rows = table.select(*months, F.lit(1).alias("before"), F.lit(0).alias("kept")).unionByName(
            left.select(*months, F.lit(0).alias("before"), F.lit(1).alias("kept")))
        month = lambda c: F.col(c).cast("int") if months else F.lit(None).cast("int")
        counts = rows.groupBy(*months).agg(F.sum("before").alias("before"), F.sum("kept").alias("kept")).select(
            F.lit(name).alias("table_name"), month("year").alias("year"), month("month").alias("month"),
            (F.col("before") - F.col("kept")).cast("bigint").alias("removed"), F.col("kept").cast("bigint").alias("kept"))
        out = counts if out is None else out.unionByName(counts)
    return out
