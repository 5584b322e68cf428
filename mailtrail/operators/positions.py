"""Consecutive 1-based positions in a global order, computed without one task.

Rows are range-partitioned and sorted by the order and written once to the
checkpoint folder, so the counting pass and the numbering pass read the very
same partitions even if the input's order is not deterministic.  Every
partition is counted, and each row's position is its partition's offset plus
its index inside the partition, which ``monotonically_increasing_id`` encodes
in its low 33 bits.  Only the per-partition counts reach the driver, and the
offset table holds one row per partition, so the cost does not depend on the
number of rows and everything stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.session import checkpoint_root


def with_position(df: DataFrame, order_cols: Sequence[str], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """``df`` plus a bigint column ``name`` numbering rows 1, 2, ... by ``order_cols``.

    Ties keep an arbitrary but consistent order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
            .checkpoint(eager=True)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted((r["_pid"], r["count"]) for r in laid.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, count in counts:
        offsets.append((pid, total))
        total += count
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # One row per partition: its size is bounded by the partition count.
    return (laid.join(F.broadcast(table), "_pid", "left")
            .withColumn(name, (F.col("_offset") + index + 1).cast("bigint"))
            .drop("_pid", "_mid", "_offset"))
