"""First-landing registry: which event ids earlier micro-batches already took.

A stream reads the feed in landing order, so the first landing of an event is
in the earliest micro-batch that holds it.  Within a batch the earliest
landing per id is chosen by ranking; ids that an earlier batch already took
are dropped by an anti join against the registry.  The registry is
partitioned by landing day and the anti join reads only the days a repeated
landing can still come from (``delay`` before the batch's first landing), so
its cost follows the batch, not the history.

Each registry row carries the batch that took it, and a batch ignores its own
rows: a micro-batch replayed after a failure therefore computes the same
first landings again, and its idempotent sinks rewrite the same output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.operators.activities import dedupe_activity_feed
from mailtrail.sources.sinks import path_exists

REGISTRY_SCHEMA = "activity_id bigint, landed_at timestamp_ntz, batch_id bigint, landing_day date"


def delay_days(delay: str) -> int:
    """Whole days of a lateness allowance such as ``'21 days'`` or ``'3 weeks'``."""
    number, unit = delay.split()
    days = int(number) * {"day": 1, "days": 1, "week": 7, "weeks": 7}[unit.lower()]
    return max(days, 1)


def record_first_landings(firsts: DataFrame, batch_id: int, registry_path: str) -> None:
    """Add the ids a batch took; rewriting the same batch replaces its rows.

    Rows are range-partitioned by landing day and id, so each task writes a
    contiguous stretch of days (few files per day) and a busy day is still
    spread over several tasks.
    """
    n = int(firsts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (firsts.select("activity_id", "landed_at", F.lit(batch_id).cast("bigint").alias("batch_id"),
                   F.to_date("landed_at").alias("landing_day"))
     .repartitionByRange(n, "landing_day", "activity_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("landing_day", "batch_id").parquet(registry_path))
