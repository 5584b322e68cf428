"""Email domains whose bounces suddenly rise, as events stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.ids import id_key
from mailtrail.functions.times import seconds_between
from mailtrail.operators.rollups import email_domain
from mailtrail.streaming.changelog import read_partials, write_batch_partition
from mailtrail.streaming.facts import DEFAULT_DELAY, MAX_FILES_PER_TRIGGER, read_stream, stream_paths
from mailtrail.streaming.registry import new_first_landings, record_first_landings

QUARTER_SECONDS = 900


def stream_bounce_counts(spark: SparkSession, feed_path: str, directory: DataFrame, root: str, delay: str = DEFAULT_DELAY,
                         max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, trigger: dict | None = None):
    """Count bounces per email domain and quarter hour; returns the running query.

    Each micro-batch counts the events no earlier batch took (see ``registry``)
    and writes its counts under its own id, so a restart or replay changes nothing.
    """
    paths = stream_paths(root)
    bounces = read_stream(spark, schemas.ACTIVITY_FEED, feed_path, max_files_per_trigger).filter(
        (F.col("activity_type") == "bounce") & (F.year("activity_at") >= 2000))
    domains = directory.select(id_key("contact_id").alias("key"), F.trim(email_domain("email")).alias("domain")).filter("domain <> ''")

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = new_first_landings(batch, batch_id, paths["bounce_registry"], delay)
        quarter = F.floor(seconds_between(F.lit("1970-01-01 00:00:00"), "activity_at") / QUARTER_SECONDS).alias("quarter")
        counts = firsts.withColumn("key", id_key("contact_id")).join(domains, "key").groupBy("domain", quarter).agg(F.count(F.lit(1)).alias("n"))
        write_batch_partition(counts, batch_id, paths["bounce_changes"])
        record_first_landings(firsts, batch_id, paths["bounce_registry"])

    return (bounces.writeStream.foreachBatch(write)
            .option("checkpointLocation", os.path.join(paths["checkpoints"], "bounces"))
            .trigger(**(trigger or {"availableNow": True})).start())


def combine_bounces(partials: DataFrame) -> DataFrame:
    """Counts of all batches added up."""
    return partials.groupBy("domain", "quarter").agg(F.sum("n").alias("n"))


def bounce_bursts(spark: SparkSession, root: str, least: int = 10, rise: int = 3) -> DataFrame:
    """Hours, one from every full quarter hour on, with at least ``least`` bounces of a
    domain and ``rise`` times as many as its hourly average over the 24 hours before."""
    counts = combine_bounces(read_partials(spark, stream_paths(root)["bounce_changes"]))
    hours = (counts.select("domain", "quarter", "n", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("back"))
             .groupBy("domain", (F.col("quarter") - F.col("back")).alias("quarter"))
             .agg(F.sum("n").alias("bounces"), F.sum(F.when(F.col("back") == 0, F.col("n"))).alias("own")))
    day_before = Window.partitionBy("domain").orderBy("quarter").rangeBetween(-96, -1)
    found = hours.withColumn("earlier", F.coalesce(F.sum("own").over(day_before), F.lit(0)))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(mins=(F.col("quarter") * 15).cast("int"))
    return found.filter((F.col("bounces") >= least) & (F.col("bounces") * 24 >= rise * F.col("earlier"))).select(
        "domain", start.alias("window_start"), "bounces", "earlier")
