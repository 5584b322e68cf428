"""Whom campaigns reached: any range of days, all subtotals, and the busiest contacts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUBE_COLUMNS = ["campaign_cd", "cell_cd", "action_type_code", "month"]


def write_daily_reach(facts: DataFrame, path: str) -> None:
    """Store, for each day of ``facts``, its distinct contacts and whether they opened or clicked.

    A day is one partition; writing it again replaces it and leaves the other days as they are.
    """
    responded = F.max(F.col("activity_type").isin("open", "click")).alias("responded")
    (facts.groupBy(F.to_date("sent_at").alias("day"), "contact_id").agg(responded)
     .repartitionByRange("day", "contact_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def reach_of_ranges(ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """Exact number of distinct contacts and responders in each range ``[range_from, range_to)``.

    Only the stored daily state is read, and once for all ranges.  A contact counts on
    its first day within a range: that day whose previous one lies before the range.
    So contacts are counted per day and previous day, and ranges add up these counts.
    """
    earlier = Window.partitionBy("contact_id").orderBy("day")
    response = F.when(F.col("responded"), F.col("day"))
    seen = F.struct(F.lit("reach").alias("kind"), F.lag("day").over(earlier).alias("before"))
    responded = F.struct(F.when(F.col("responded"), "responders").alias("kind"),
                         F.max(response).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    steps = (daily.select("day", F.array(seen, responded).alias("steps")).select("day", F.inline("steps"))
             .filter("kind IS NOT NULL").groupBy("day", "kind", "before").agg(F.count(F.lit(1)).alias("n")))
    first_days = _stored_days(ranges, daily, steps).filter("before IS NULL OR before < range_from")
    count = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(kind)
    return _every_range(ranges, first_days.groupBy("range_from", "range_to").agg(count("reach"), count("responders")))


def _stored_days(ranges: DataFrame, daily: DataFrame, state: DataFrame) -> DataFrame:
    """The rows of ``state`` for every day of each different range; ``daily`` says which days are stored."""
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    start = F.greatest("range_from", F.lit(first).cast("date"))
    end = F.least(F.date_sub("range_to", 1), F.lit(last).cast("date"))
    days = ranges.select("range_from", "range_to").distinct().filter(start <= end)
    return days.select("range_from", "range_to", F.explode(F.sequence(start, end)).alias("day")).join(state, "day")


def _every_range(ranges: DataFrame, counts: DataFrame) -> DataFrame:
    """Ranges without any stored day count 0."""
    return (ranges.select("request_id", "range_from", "range_to").join(counts, ["range_from", "range_to"], "left")
            .select("request_id", "range_from", "range_to", "reach", "responders")
            .fillna(0, ["reach", "responders"]))


def write_daily_sketches(facts: DataFrame, path: str, lg_k: int = 14) -> None:
    """Store one row per day of ``facts``: a sketch of its contacts and one of those that opened or clicked.

    A sketch has at most about ``2 ** lg_k`` bytes however many contacts a day has, so
    years of days stay small.  All days must be written with the same ``lg_k``.  A day
    is one partition; writing it again replaces it and leaves the other days as they are.
    """
    responder = F.when(F.col("activity_type").isin("open", "click"), F.col("contact_id"))
    (facts.groupBy(F.to_date("sent_at").alias("day"))
     .agg(F.hll_sketch_agg("contact_id", F.lit(lg_k)).alias("contacts"), F.hll_sketch_agg(responder, F.lit(lg_k)).alias("responders"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def approx_reach_of_ranges(ranges: DataFrame, sketches: DataFrame) -> DataFrame:
    """Like ``reach_of_ranges``, from the sketches of ``write_daily_sketches``: about 1% off, with work that
    follows the number of days and not that of contacts."""
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c))
    counts = _stored_days(ranges, sketches, sketches).groupBy("range_from", "range_to").agg(
        estimate("contacts").alias("reach"), estimate("responders").alias("responders"))
    return _every_range(ranges, counts)


def response_cube(report: DataFrame) -> DataFrame:
    """Responses and distinct contacts by campaign, cell, action and month, with all subtotals.

    NULL stands for all values.  Rows are counted per contact first, and the counts of
    a contact are brought together once: its part in every subtotal is then made where
    they are, and only subtotals are shuffled.
    """
    rows = report.withColumn("month", F.substring("action_date", 1, 7))
    per_contact = rows.groupBy(*CUBE_COLUMNS, "contact_id").agg(F.count(F.lit(1)).alias("n"))
    subsets = [some for k in range(len(CUBE_COLUMNS) + 1) for some in combinations(CUBE_COLUMNS, k)]
    cells = F.array(*[F.struct(F.lit(i).alias("subset"), *[(F.col(c) if c in some else F.lit(None).cast("string")).alias(c) for c in CUBE_COLUMNS])
                      for i, some in enumerate(subsets)])
    cube = (per_contact.repartition("contact_id").select("contact_id", "n", F.inline(cells))
            .groupBy("contact_id", *CUBE_COLUMNS, "subset").agg(F.sum("n").alias("n")))
    return cube.groupBy(*CUBE_COLUMNS, "subset").agg(F.sum("n").alias("responses"), F.count(F.lit(1)).alias("contacts")).drop("subset")


def most_active_contacts(facts: DataFrame, share: float = 0.0045, tracked: int = 65_536) -> DataFrame:
    """Contacts with at least ``share`` of all clicks, and about how many clicks they have.

    A frequency sketch per task holds at most ``tracked`` contacts; only sketches
    are shuffled.  Counts are off by at most about 4 / ``tracked`` of all clicks,
    and exact with fewer contacts than that.
    """
    clicks = facts.filter(F.col("activity_type") == "click")
    found = clicks.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(contact_id, {int(1 / share) + 1}, {tracked})").alias("top"))
    return (found.select("n", F.explode("top").alias("t")).filter(F.col("t.count") >= share * F.col("n"))
            .select(F.col("t.item").alias("contact_id"), F.col("t.count").cast("double").alias("clicks")))
