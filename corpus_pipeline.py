"""From raw documents to packed training sequences.

Each stage takes the documents that the stages before it kept, writes its
result as Parquet and hands that on.  Every stage but the last returns the
columns of ``documents``.

Texts may be very long, so few of them go to a Python worker at once.  That is a
setting of the session, and every stage makes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mailtrail.llm import language, packing, pii, quality, simhash
from mailtrail.llm.samples import free_name
from mailtrail.session import new_work_dir

TEXTS_AT_ONCE = 500


def small_batches(spark: SparkSession) -> None:
    """Bounds the memory of Python workers; Spark's own setting is 10,000 rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: no text, no letter, or unlike every known language.

    If no document says its language, all with a letter stay.
    """
    small_batches(spark)
    model = language.fit_known_language(docs)
    name = free_name(docs, "known")
    return language.with_known_language(docs, model, name=name).where(name).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier finds more likely bad than good."""
    small_batches(spark)
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    name = free_name(docs, "quality")
    return quality.with_quality(docs, model, name=name).where(F.col(name) >= 0.5).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the smallest id, and one without an id only if none has one.

    Ids may be null or repeated, so rows get a key of their own, which is written before they are grouped.
    """
    small_batches(spark)
    folder = new_work_dir(spark, "groups")
    row = free_name(docs, "row")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    docs.withColumn(row, key).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_duplicates(rows, id_col=row, words=3, distance=2)
    others = groups.where(F.col(f"{row}.number") != F.col("component_id.number")).select(F.col(f"{row}.number").alias("number"))
    return rows.join(others, rows[row]["number"] == others["number"], "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind and brings the length up to date."""
    small_batches(spark)
    return docs.withColumn("text", pii.masked(F.col("text"))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences; each piece comes with its token ids."""
    small_batches(spark)
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", keep_known_language),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; returns the packed sequences' pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
