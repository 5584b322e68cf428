"""Groups of documents whose texts are equal to the byte.

Texts are grouped by a 128-bit hash.  That two different texts share one is all
but impossible, yet it is ruled out: the distinct texts of each hash are
counted, after equal ones have met within their tasks, so a text that fills a
third of the table is shuffled once per task.  Should a hash have several
texts, its documents are grouped by the text too.

From there on only short rows are moved.  Groups that hold more than a
thousandth of all rows are fewer than a thousand, so they are broadcast and the
rows of such a group stay spread over all tasks.

Null texts count as empty, and equal each other.  Rows without an id are kept
only if no copy has one; of rows that share the kept id, one is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from mailtrail.session import new_work_dir

#: Groups with more than this share of all rows are broadcast.
LARGE_SHARE = 0.001


def content_hash(text: Column) -> Column:
    """128 bits of a binary value."""
    return F.unhex(F.md5(text))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest: bool = False, carried: Sequence[str] = (),
                hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row for each document: ``id_col``, ``carried`` columns, ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the smallest id of the documents with this text, or the ``largest``.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "copies")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(hashed(text).alias("hash"), text.alias("text"), F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carried))).alias("own"))
    shared = written(texts.select("hash", "text").distinct().groupBy("hash").count().where("count > 1").select("hash"), "shared_hashes")
    if shared.isEmpty():
        told = texts.withColumn("tie", F.lit(b""))
    else:
        marked = shared.withColumn("is_shared", F.lit(True))
        told = texts.join(marked, "hash", "left").withColumn("tie", F.when(F.col("is_shared"), F.col("text")).otherwise(F.lit(b"")))
    rows = written(told.select("hash", "tie", "own", F.monotonically_increasing_id().alias("row")), "rows")

    has_id = F.col("own.id").isNotNull()
    best = F.max(F.struct(has_id, F.col("own.id").alias("id"), "row")) if largest else F.min(F.struct(~has_id, F.col("own.id").alias("id"), "row"))
    groups = rows.groupBy("hash", "tie").agg(F.count("*").alias("size"), best.alias("best"))
    repeated = written(groups.where("size > 1"), "groups")
    is_large = F.col("size") > LARGE_SHARE * rows.count()
    large, key = F.broadcast(repeated.where(is_large)), ["hash", "tie"]
    found = rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(repeated.where(~is_large), key, "left"))
    alone = F.col("size").isNull()
    return found.select(
        F.col("own.id").alias(id_col), *(F.col(f"own.c{i}").alias(c) for i, c in enumerate(carried)),
        F.when(alone, F.col("own.id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"), (alone | (F.col("row") == F.col("best.row"))).alias("kept"))
