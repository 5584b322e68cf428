"""What contacts did one after the other: triggers of opt-outs, reading sessions, paths, and history.

A contact may own a large share of all events, so none of these sorts a
contact's whole history in one task.  Events are first reduced to what the
question needs: the last send, one row per half hour, distinct times per week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.functions.ids import canonical_contact_id, id_key, is_empty_id
from mailtrail.functions.times import seconds_between
from mailtrail.operators.asof import latest_before

WEEK_SECONDS = 7 * 86400


def _is(kind: str) -> Column:
    return F.col("activity_type") == kind


def _seconds(c: str) -> Column:
    return seconds_between(F.lit("1970-01-01 00:00:00"), c)


def opt_out_triggers(facts: DataFrame) -> DataFrame:
    """The last message every contact was sent at or before its first opt-out.

    The opt-out times (one row per contact) meet the sends by contact, and the
    latest send is found by an aggregate, which combines rows before the shuffle.
    ``facts`` is read twice, so pass a stored table.
    """
    opted = facts.filter(_is("unsubscribe")).groupBy("contact_id").agg(F.min("sent_at").alias("opted_out_at"))
    sends = facts.filter(_is("send")).select("contact_id", "sent_at", "activity_id", "message_id", "message_name")
    last = (sends.join(opted, "contact_id").filter(F.col("sent_at") <= F.col("opted_out_at"))
            .groupBy("contact_id").agg(F.max(F.struct("sent_at", "activity_id", "message_id", "message_name")).alias("s")))
    return opted.join(last, "contact_id", "left").select(
        "contact_id", "opted_out_at", "s.sent_at", "s.message_id", "s.message_name",
        seconds_between("s.sent_at", "opted_out_at").alias("seconds_to_opt_out"))


def contact_sessions(facts: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Opens and clicks of every contact in sessions, which a pause of ``pause_seconds`` or more ends.

    Events within one stretch of that length always belong together, so they
    are aggregated first, without sorting.  Only the stretches, at most 48 a day
    and contact for half hours, are then put in order and joined to sessions.
    """
    events = facts.filter(F.col("activity_type").isin("open", "click"))
    stretch = F.floor(_seconds("sent_at") / pause_seconds).alias("stretch")
    stretches = events.groupBy("contact_id", stretch).agg(
        F.min("sent_at").alias("started_at"), F.max("sent_at").alias("ended_at"), F.count_if(_is("open")).alias("opens"),
        F.count_if(_is("click")).alias("clicks"), F.collect_set("message_id").alias("read"))
    order = Window.partitionBy("contact_id").orderBy("stretch")
    pause = seconds_between(F.lag("ended_at").over(order), "started_at")
    starts = F.coalesce((pause >= pause_seconds).cast("int"), F.lit(1))
    numbered = stretches.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order))
    return numbered.groupBy("contact_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("opens").alias("opens"),
        F.sum("clicks").alias("clicks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("read")))).cast("bigint").alias("messages")).drop("session")


def message_paths(facts: DataFrame, within_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Opt-outs that followed a send, an open and a click, in that order and within the time given.

    Each step takes the latest event before the next one, which is the path
    with the latest send.  All steps lie within ``within_seconds`` before the
    opt-out, so time is cut into stretches of that length and each event
    serves its own and the next one.  Repeated times of a contact and type count
    once, which bounds a stretch by its seconds.  ``facts`` is read twice, so pass
    a stored table.
    """
    opted = facts.filter(_is("unsubscribe"))
    stretch = F.floor(_seconds("sent_at") / within_seconds)
    steps = (facts.filter(F.col("activity_type").isin("send", "open", "click"))
             .join(opted.select("contact_id").distinct(), "contact_id", "left_semi")
             .select("contact_id", "activity_type", "sent_at").distinct()
             .select("contact_id", F.explode(F.array(stretch, stretch + 1)).alias("stretch"), "activity_type", "sent_at",
                     F.lit(None).cast("bigint").alias("activity_id")))
    events = steps.unionByName(opted.select("contact_id", stretch.alias("stretch"), "activity_type", "sent_at", "activity_id"))
    so_far = Window.partitionBy("contact_id", "stretch").orderBy("sent_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = lambda kind, *values: F.max(F.when(_is(kind), F.struct("sent_at", *values))).over(so_far)
    paths = (events.withColumn("mailed", latest("send")).withColumn("opened", latest("open", "mailed"))
             .withColumn("clicked", latest("click", "opened")).filter(_is("unsubscribe")))
    found = paths.select("activity_id", "contact_id", F.col("clicked.opened.mailed.sent_at").alias("mailed_at"),
                         F.col("clicked.opened.sent_at").alias("opened_at"), F.col("clicked.sent_at").alias("clicked_at"),
                         F.col("sent_at").alias("opted_out_at"))
    return found.filter(seconds_between("mailed_at", "opted_out_at") <= within_seconds)


def contact_history(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every fact with the campaign and cell its contact belonged to at that time, and ``since`` when.

    Updates become intervals up to the contact's next update; of updates at the
    same time the one with the largest id counts.  A fact lies in one interval
    of its contact at most.
    """
    order = Window.partitionBy("key").orderBy("updated_at", "update_id")
    intervals = (updates.select(id_key("contact_id").alias("key"), "updated_at", "update_id", "campaign_cd", "cell_cd")
                 .withColumn("until", F.lead("updated_at").over(order))
                 .filter(F.col("until").isNull() | (F.col("until") > F.col("updated_at"))))
    holds = ((id_key("contact_id") == F.col("key")) & (F.col("sent_at") >= F.col("updated_at"))
             & (F.col("until").isNull() | (F.col("sent_at") < F.col("until"))))
    return facts.select("activity_id", "contact_id", "message_id", "activity_type", "sent_at").join(intervals, holds, "left").select(
        "activity_id", "contact_id", "message_id", "activity_type", "sent_at", "campaign_cd", "cell_cd", F.col("updated_at").alias("since"))


def conversion_attribution(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Every conversion among the deduplicated ``events`` with the latest click of its contact before it."""
    conversions = events.filter(_is("conversion")).select(
        "activity_id", F.when(~is_empty_id("contact_id"), canonical_contact_id("contact_id")).alias("contact_id"),
        F.col("activity_at").alias("at"), "message_id")
    clicks = facts.filter(_is("click")).select("contact_id", F.col("sent_at").alias("at"), "activity_id", "message_id", "message_name")
    found = latest_before(conversions, clicks, "contact_id", "at", ["activity_id"], "click")
    return found.select("activity_id", "contact_id", F.col("at").alias("converted_at"), "message_id",
                        F.col("click.activity_id").alias("click_id"), F.col("click.at").alias("clicked_at"),
                        F.col("click.message_id").alias("clicked_message_id"), F.col("click.message_name").alias("clicked_message_name"),
                        seconds_between("click.at", "at").alias("seconds_to_convert"))


def unresponsive_contacts(facts: DataFrame) -> DataFrame:
    """Contacts with sends after their latest open or click, and how many.  ``facts`` is read twice, so pass a stored table."""
    answered = (facts.filter(F.col("activity_type").isin("open", "click")).groupBy("contact_id")
                .agg(F.max("sent_at").alias("last_response_at")))
    open_sends = (facts.filter(_is("send")).select("contact_id", "sent_at").join(answered, "contact_id", "left")
                  .filter(F.col("last_response_at").isNull() | (F.col("sent_at") > F.col("last_response_at"))))
    return open_sends.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("unanswered_sends"), F.min("sent_at").alias("first_unanswered_at"),
        F.max("sent_at").alias("last_unanswered_at"), F.max("last_response_at").alias("last_response_at"))


def engagement_cohorts(facts: DataFrame) -> DataFrame:
    """Of the contacts first mailed in a week, how many open or click in each later week.

    Facts are reduced to one row per contact and week first.  ``facts`` is read
    several times, so pass a stored table.
    """
    week = F.to_date(F.date_trunc("WEEK", "sent_at"))
    cohorts = facts.filter(_is("send")).groupBy("contact_id").agg(F.min(week).alias("cohort_week"))
    active_weeks = facts.filter(F.col("activity_type").isin("open", "click")).select("contact_id", week.alias("week")).distinct()
    active = (active_weeks.join(cohorts, "contact_id").filter(F.col("week") >= F.col("cohort_week"))
              .groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    last = facts.agg(F.max(week).alias("last")).first()["last"]
    weeks = F.floor(F.datediff(F.lit(last).cast("date"), "cohort_week") / 7).cast("int")
    grid = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("contacts")).select(
        "cohort_week", F.explode(F.sequence(F.lit(0), weeks)).alias("weeks_after"), "contacts")
    return (grid.join(active, ["cohort_week", "weeks_after"], "left").fillna(0, ["active"])
            .select("cohort_week", "weeks_after", "contacts", "active", (F.col("active") / F.col("contacts")).alias("share")))


def cell_comparison(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Open rates of every campaign's cells against the campaign's other cells, with the z value of the difference.

    A contact counts in each cell it was mailed in, and as opened if it opened
    one of those messages at or after that send.  ``facts`` is read twice, so pass
    a stored table.
    """
    sends = contact_history(facts.filter(_is("send")), updates).filter(F.col("campaign_cd") != "")
    mailed = sends.groupBy("campaign_cd", F.coalesce("cell_cd", F.lit("")).alias("cell_cd"), "contact_id", "message_id").agg(F.min("sent_at").alias("mailed_at"))
    opens = facts.filter(_is("open")).groupBy("contact_id", "message_id").agg(F.max("sent_at").alias("opened_at"))
    per_contact = (mailed.join(opens, ["contact_id", "message_id"], "left").groupBy("campaign_cd", "cell_cd", "contact_id")
                   .agg(F.max(F.coalesce(F.col("opened_at") >= F.col("mailed_at"), F.lit(False))).alias("opened")))
    cells = per_contact.groupBy("campaign_cd", "cell_cd").agg(F.count(F.lit(1)).alias("mailed"), F.count_if("opened").alias("opened"))
    campaign = Window.partitionBy("campaign_cd")
    cells = cells.withColumns({f"rest_{c}": F.sum(c).over(campaign) - F.col(c) for c in ("mailed", "opened")})
    rate, rest = F.col("opened") / F.col("mailed"), F.try_divide("rest_opened", "rest_mailed")
    p = (F.col("opened") + F.col("rest_opened")) / (F.col("mailed") + F.col("rest_mailed"))
    error = F.sqrt(p * (1 - p) * (1 / F.col("mailed") + F.try_divide(F.lit(1), "rest_mailed")))
    return cells.select("campaign_cd", "cell_cd", "mailed", "opened", "rest_mailed", "rest_opened", rate.alias("open_rate"), rest.alias("rest_rate"),
                        F.round(F.try_divide(rate - rest, error), 6).alias("z"))
