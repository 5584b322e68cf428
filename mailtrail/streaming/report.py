"""The response report as a stream of appended text files."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.formatting import pipe_line
from mailtrail.operators.report import (REPORT_HEADER, activity_actions, forward_actions,
                                        responses_for)
from mailtrail.sources.sinks import write_response_files
from mailtrail.streaming.changelog import read_days, write_batch_partition
from mailtrail.streaming.facts import read_fact_stream, read_forward_versions, stream_paths

FORWARD_KEYS = ["delivery_id", "contact_id"]
REPORTED_FORWARDS = "delivery_id string, contact_id string, first_day date, batch_id bigint"


def activity_rows(rows: DataFrame) -> DataFrame:
    """The activity responses among the reported rows."""
    return rows.filter(F.col("version").isNull())


def newest_forwards(rows: DataFrame) -> DataFrame:
    """Of each forward among the reported rows, only the newest version."""
    newest = Window.partitionBy(*FORWARD_KEYS).orderBy(F.desc("version"), F.desc("batch_id"))
    return (rows.filter(F.col("version").isNotNull())
            .withColumn("_rank", F.rank().over(newest)).filter(F.col("_rank") == 1).drop("_rank"))


def stream_response_report(spark: SparkSession, root: str, contacts: DataFrame,
                           clock: str = "24h", trigger: dict | None = None):
    """Emit response rows as activity facts and forward rows arrive.

    The activity facts and the changelog of forwards are read as file streams
    and joined to the static contact table.  Every micro-batch is written as
    Parquet rows and as a headed ``|``-separated text folder, both under
    ``batch_id=<id>`` so a replayed batch replaces its own output.

    The text files are only added to, so a forward is put there once, when it
    is first reported.  If its start changes later, the rows get the new
    version, and ``streamed_response_rows`` shows that one alone.  The
    forwards reported before are looked up from the batch's earliest first
    landing on, as a forward's first landing never moves to a later day.
    Activities are reported once anyway, so only the forwards are shuffled.
    """
    paths = stream_paths(root)
    versions = read_forward_versions(spark, root)
    keys = ["delivery_id", "first_day", "version"]
    forwards = responses_for(forward_actions(versions, keep=keys), contacts, clock)
    facts = read_fact_stream(spark, root)
    responses = responses_for(activity_actions(facts), contacts, clock).select(
        *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in keys],
        *schemas.REPORT_COLUMNS)
    reported = paths["reported_forwards"]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(rows, batch_id, paths["response_rows"])
            numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            new_forwards = newest_forwards(numbered)
            since = rows.agg(F.min("first_day").alias("m")).first()["m"]
            if since is not None:
                before = (read_days(session, reported, "first_day", since, REPORTED_FORWARDS)
                          .filter(F.col("batch_id") != batch_id).select(*FORWARD_KEYS))
                new_forwards = new_forwards.join(before, FORWARD_KEYS, "left_anti")
            slices = session.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
            write_response_files(
                activity_rows(numbered).unionByName(new_forwards.select(*numbered.columns))
                .select("batch_id", pipe_line(schemas.REPORT_COLUMNS).alias("line")),
                slices, paths["responses"], REPORT_HEADER, part_col="batch_id", in_place=True)
            if since is not None:
                (new_forwards.select(*FORWARD_KEYS, "first_day", "batch_id").distinct()
                 .repartitionByRange("first_day", "delivery_id")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("first_day", "batch_id").parquet(reported))
        finally:
            rows.unpersist()

    return (responses.unionByName(forwards).writeStream.foreachBatch(write)
            .option("checkpointLocation", os.path.join(paths["checkpoints"], "report"))
            .trigger(**(trigger or {"availableNow": True})).start())


def streamed_response_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every response the stream has reported, forwards as they stand now."""
    rows = spark.read.parquet(stream_paths(root)["response_rows"])
    return activity_rows(rows).unionByName(newest_forwards(rows)).select(*schemas.REPORT_COLUMNS)
