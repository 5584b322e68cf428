"""Table and file sinks.

* Facts go to Parquet partitioned by ``year, month`` of their event time.
  Appends first drop rows whose key is already stored in the same month, so
  writing a batch again adds nothing and other days of the month survive.
* Dimensions and ledgers are written as new snapshots, never over the
  snapshot being read.
* Response files are ``|``-separated text, one folder per month slice.
* Extracts are ``|``-separated, fully quoted CSV with a header.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.operators.activities import with_month
from mailtrail.session import computed_once


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table of part files) rather than one file."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def new_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its full address; an existing one is an error."""
    if path_exists(spark, path):
        raise FileExistsError(path)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jpath)
    return fs.makeQualified(jpath).toString()


def split_pre_2000(df: DataFrame, ts_col: str) -> tuple[DataFrame, DataFrame]:
    """(rows that may be stored, rows refused because their year is before 2000)."""
    year = F.year(ts_col)
    return df.filter(year >= 2000), df.filter(year.isNull() | (year < 2000))


def not_stored(rows: DataFrame, path: str, keys: Sequence[str],
               months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """The rows (with ``year`` and ``month``) whose ``keys`` their month partition of ``path`` lacks.

    With ``months`` only those partitions are looked at.  Keys are compared first and
    alone, so when rows are written again, the rows themselves are not shuffled.
    """
    spark = rows.sparkSession
    if not path_exists(spark, path):
        return rows
    cond = None
    for y, m in months or []:
        c = (F.col("year") == y) & (F.col("month") == m)
        cond = c if cond is None else cond | c
    month_keys = ["year", "month", *keys]
    stored = spark.read.schema(rows.select(*month_keys).schema).parquet(path)
    if cond is not None:
        stored = stored.filter(cond)
    new = computed_once(rows.select(*month_keys).join(stored, month_keys, "left_anti").distinct())
    new = new.toDF(*[f"_new_{c}" for c in month_keys])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in month_keys])
    return rows.join(new, same, "left_semi")


def write_monthly(df: DataFrame, path: str, ts_col: str, keys: Sequence[str],
                  months: Sequence[tuple[int, int]] | None = None,
                  in_place: bool = False) -> DataFrame:
    """Append rows to ``path`` partitioned by the year and month of ``ts_col``.

    Rows with a year before 2000 (or no time) are refused and returned so the
    caller can report them.  Rows whose ``keys`` already exist in their month
    partition are skipped, so a rerun adds nothing and keeps the first values.
    ``months`` optionally names the partitions the batch can touch; the lookup
    of stored keys then reads only the key columns of those.  It covers whole
    months, as a row may land again with a changed time.  With ``in_place=True``
    the tasks of ``df`` already hold a stretch of time each, and a new table is
    written without another shuffle.
    """
    storable, refused = split_pre_2000(df, ts_col)
    rows = with_month(storable, ts_col) if "year" not in df.columns else storable
    # Each task gets a stretch of time, so a month has few files, each file spans a
    # narrow range, and window scans skip the others by their statistics.
    if not in_place or path_exists(df.sparkSession, path):
        rows = not_stored(rows, path, keys, months).repartitionByRange("year", "month", ts_col)
    (rows.sortWithinPartitions("year", "month", ts_col)
     .write.mode("append").option("compression", "zstd").partitionBy("year", "month").parquet(path))
    return refused


def months_between_bounds(start, end) -> list[tuple[int, int]]:
    """The (year, month) pairs a half-open window ``[start, end)`` touches."""
    import datetime as dt

    def parse(v):
        if isinstance(v, dt.datetime):
            return v
        if isinstance(v, dt.date):
            return dt.datetime(v.year, v.month, v.day)
        return dt.datetime.fromisoformat(str(v).strip())

    s, e = parse(start), parse(end) - dt.timedelta(microseconds=1)
    out, y, m = [], s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a table snapshot to a new folder; an existing folder is an error."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def write_response_files(lines: DataFrame, slices: DataFrame, path: str,
                         header: str, single_file: bool = False,
                         num_partitions: int | None = None,
                         part_col: str = "slice_start", in_place: bool = False,
                         line: str | Column = "line") -> None:
    """Write one headed text file per slice below ``path``.

    ``lines`` holds ``part_col, line``; ``slices`` holds every ``part_col``
    value to write, so a slice without lines still gets its header.  ``line`` may
    also be an expression over other columns of ``lines``, which are then moved in
    place of the longer text.  Each slice is a folder ``<part_col>=<value>``.  By default a large slice is
    spread over several part files by range partitioning; the header sorts
    first, so the part files in name order form the slice's file.  With
    ``single_file=True`` each slice is written by one task into one file.
    With ``in_place=True`` every task writes the lines it has, without a shuffle;
    that suits a single slice, as each task adds a part file to each of its slices.
    Rewriting replaces exactly the slices written (dynamic overwrite).
    """
    if isinstance(line, str):
        lines, line = lines.select(part_col, line), F.col(line)
    heads = slices.select(part_col, F.lit(0).alias("_ord"))
    allrows = heads.unionByName(lines.withColumn("_ord", F.lit(1)), allowMissingColumns=True)
    order = [part_col, "_ord", F.xxhash64(*[c for c in lines.columns if c != part_col])]
    text = F.when(F.col("_ord") == 0, F.lit(header)).otherwise(line)
    if single_file:
        laid = allrows.repartition(part_col)
    elif in_place:
        laid = allrows  # the headers' tasks come first, and so do their part files
    else:
        n = num_partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid = allrows.repartitionByRange(n, *order)
    (laid.sortWithinPartitions(*order)
     .select(part_col, text.alias("line"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).text(path))


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """The written response files as ``slice_start, line`` rows, header lines included."""
    return (spark.read.text(path)
            .select(F.col("slice_start").cast("date").alias("slice_start"),
                    F.col("value").alias("line")))


EXTRACT_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": "\\",
    "quoteAll": "true",
    "header": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_extract(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write an extract into a new folder: ``|`` separator, header, every field
    in double quotes, ``\\n`` line ends.  NULLs must already be rendered as text."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**EXTRACT_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an extract back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).options(**EXTRACT_OPTIONS)
            .option("multiLine", "true").csv(path)
            .select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]))
