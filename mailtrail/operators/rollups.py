"""Engagement rollups and response summaries.

Every rollup is a grouped aggregation with algebraic aggregates (count, min,
max, min_by), so Spark combines rows before the shuffle and a contact or
message holding a large share of the events costs no more than its distinct
keys.  Distinct counts first reduce to distinct keys with a grouping, then
count, instead of collecting sets per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.functions.actions import action_code
from mailtrail.functions.formatting import text_or_empty
from mailtrail.functions.ids import id_key
from mailtrail.functions.times import seconds_between
from mailtrail.operators.merge import upsert

ENGAGEMENT_KEYS = ["contact_id", "message_id", "delivery_id"]


def _is(t: str) -> Column:
    return F.col("activity_type") == t


def engagement_rollup(facts: DataFrame, keys: Sequence[str] = ENGAGEMENT_KEYS) -> DataFrame:
    """Per key: earliest send; open and click counts with first and last times;
    latest hard bounce; latest unsubscribe.  Independent of input order."""
    at = F.col("sent_at")
    return facts.groupBy(*keys).agg(
        F.min(F.when(_is("send"), at)).alias("sent_at_first"),
        F.count_if(_is("open")).cast("bigint").alias("opened_count"),
        F.min(F.when(_is("open"), at)).alias("opened_at_first"),
        F.max(F.when(_is("open"), at)).alias("opened_at_last"),
        F.count_if(_is("click")).cast("bigint").alias("clicked_count"),
        F.min(F.when(_is("click"), at)).alias("clicked_at_first"),
        F.max(F.when(_is("click"), at)).alias("clicked_at_last"),
        F.max(F.when(_is("bounce"), at)).alias("bounced_at_last"),
        F.max(F.when(_is("unsubscribe"), at)).alias("unsubscribed_at_last"))


def reporting_rollup(facts: DataFrame, contacts: DataFrame, messages: DataFrame) -> DataFrame:
    """The older per contact and message table: first send, last hard bounce,
    first open and click with counts, plus stored email and message name."""
    at = F.col("sent_at")
    rolled = facts.groupBy("contact_id", "message_id").agg(
        F.min(F.when(_is("send"), at)).alias("sent_at"),
        F.max(F.when(_is("bounce"), at)).alias("bounced_at"),
        F.min(F.when(_is("open"), at)).alias("opened_at"),
        F.count_if(_is("open")).cast("bigint").alias("opened_count"),
        F.min(F.when(_is("click"), at)).alias("clicked_at"),
        F.count_if(_is("click")).cast("bigint").alias("clicked_count"))
    emails = contacts.select(id_key("contact_id").alias("_ckey"), "contact_email")
    names = messages.select("message_id", "message_name")
    return (rolled.withColumn("_ckey", id_key("contact_id"))
            .join(emails, "_ckey", "left").join(names, "message_id", "left")
            .select("contact_id", "contact_email", "message_id", "message_name", "sent_at",
                    "bounced_at", "opened_at", "opened_count", "clicked_at", "clicked_count"))


def upsert_activity_counters(facts: DataFrame, first_landed: DataFrame | None = None) -> DataFrame:
    """Fold facts in arrival order into one row per contact, message and delivery
    with the insert-or-update rules as written.

    The first event inserts its name, type, time and counters; each later
    event overwrites ``sent_at``, an open adds to the open counter and moves
    ``opened_at_last`` (a click likewise), and a bounce sets the type to
    ``bounce``.  ``opened_at_first`` is set only by an inserting open.  Facts
    need ``first_landed_at``; the order is ``(first_landed_at, activity_id)``.
    """
    rows = facts.select(
        *ENGAGEMENT_KEYS, "first_landed_at", "activity_id", "message_name", "sent_at",
        "opened_count", "opened_at_first",
        F.when(_is("open"), F.col("sent_at")).alias("opened_at_last"),
        "clicked_count", "clicked_at_first",
        F.when(_is("click"), F.col("sent_at")).alias("clicked_at_last"),
        "activity_type", _is("bounce").alias("_bounce"))
    merged = upsert(None, rows, ENGAGEMENT_KEYS, ["first_landed_at", "activity_id"], {
        "message_name": "keep",
        "sent_at": "overwrite",
        "opened_count": "add",
        "opened_at_first": "keep",
        "opened_at_last": "overwrite_present",
        "clicked_count": "add",
        "clicked_at_first": "keep",
        "clicked_at_last": "overwrite_present",
        "activity_type": "keep",
        "_bounce": lambda v, o: F.bool_or(v),
    })
    return merged.select(
        *ENGAGEMENT_KEYS, "message_name", "sent_at",
        F.col("opened_count").cast("bigint").alias("opened_count"), "opened_at_first",
        "opened_at_last", F.col("clicked_count").cast("bigint").alias("clicked_count"),
        "clicked_at_first", "clicked_at_last",
        F.when(F.col("_bounce"), F.lit("bounce")).otherwise(F.col("activity_type"))
        .alias("activity_type"))


def daily_action_counts(actions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per day and action code: responses of stored contacts and distinct contacts.

    Actions are counted per contact, day and code before they meet the contacts."""
    counted = (actions.groupBy(id_key("contact_id").alias("_ckey"),
                               F.to_date("action_at").alias("day"),
                               text_or_empty(action_code("type")).alias("action_type_code"))
               .agg(F.count(F.lit(1)).alias("_n")))
    stored = contacts.select(id_key("contact_id").alias("_ckey"),
                             text_or_empty("contact_id").alias("contact_id"))
    per_contact = (counted.join(stored, "_ckey").groupBy("day", "action_type_code", "contact_id")
                   .agg(F.sum("_n").alias("_n")))
    return (per_contact.groupBy("day", "action_type_code")
            .agg(F.sum("_n").cast("bigint").alias("responses"),
                 F.count(F.lit(1)).cast("bigint").alias("contacts")))


CODE_COLUMNS = [("SE", "sent"), ("OP", "opened"), ("CL", "clicked"), ("HB", "hard_bounced"),
                ("OO", "opted_out"), ("FR", "forwarded")]


def campaign_response_summary(actions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per campaign and cell code: distinct contacts overall and per action code.

    Actions shrink to one row per contact before they meet the stored contacts."""
    code = action_code("type")
    acted = (actions.groupBy(id_key("contact_id").alias("_ckey"))
             .agg(*[F.coalesce(F.bool_or(code == c), F.lit(False)).alias(name)
                    for c, name in CODE_COLUMNS]))
    keys = ["campaign_cd", "cell_cd"]
    stored = contacts.select(id_key("contact_id").alias("_ckey"),
                             *[text_or_empty(c).alias(c) for c in (*keys, "contact_id")])
    per_contact = (acted.join(stored, "_ckey").groupBy(*keys, "contact_id")
                   .agg(*[F.bool_or(name).alias(name) for _, name in CODE_COLUMNS]))
    return per_contact.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        *[F.count_if(F.col(name)).cast("bigint").alias(name) for _, name in CODE_COLUMNS])


def message_funnel(facts: DataFrame, messages: DataFrame) -> DataFrame:
    """Per message: senders, openers and clickers (distinct contacts), open rate
    and click-to-open rate."""
    per_contact = facts.groupBy("message_id", "contact_id").agg(
        F.bool_or(_is("send")).alias("s"), F.bool_or(_is("open")).alias("o"),
        F.bool_or(_is("click")).alias("c"))
    funnel = per_contact.groupBy("message_id").agg(
        F.count_if("s").cast("bigint").alias("senders"),
        F.count_if("o").cast("bigint").alias("openers"),
        F.count_if("c").cast("bigint").alias("clickers"))
    names = messages.select("message_id", "message_name")
    return (funnel.join(names, "message_id", "left")
            .select("message_id", "message_name", "senders", "openers", "clickers",
                    F.when(F.col("senders") > 0, F.col("openers") / F.col("senders"))
                    .alias("open_rate"),
                    F.when(F.col("openers") > 0, F.col("clickers") / F.col("openers"))
                    .alias("click_to_open")))


def forward_summary(deliveries: DataFrame, messages: DataFrame) -> DataFrame:
    """Per message: forward deliveries, distinct recipients, first and last start."""
    by_delivery = deliveries.groupBy("message_id", "delivery_id").agg(
        F.min("start").alias("_first"), F.max("start").alias("_last"))
    per_message = by_delivery.groupBy("message_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("forwards"),
        F.min("_first").alias("first_forward_at"), F.max("_last").alias("last_forward_at"))
    recipients = (deliveries.select("message_id", "contact_id").distinct()
                  .groupBy("message_id").agg(F.count("contact_id").cast("bigint")
                                             .alias("recipients")))
    names = messages.select("message_id", "message_name")
    joined = per_message.join(recipients, per_message.message_id.eqNullSafe(
        recipients.message_id), "left").drop(recipients.message_id)
    return (joined.join(names, "message_id", "left")
            .select("message_id", "message_name", "forwards",
                    F.coalesce("recipients", F.lit(0)).cast("bigint").alias("recipients"),
                    "first_forward_at", "last_forward_at"))


def open_latencies(rollup: DataFrame) -> DataFrame:
    """Whole seconds from first send to first open, per rollup row that has both."""
    ok = (F.col("sent_at_first").isNotNull() & F.col("opened_at_first").isNotNull()
          & (F.col("opened_at_first") >= F.col("sent_at_first")))
    secs = seconds_between("sent_at_first", "opened_at_first")
    return rollup.filter(ok).select("message_id", secs.cast("bigint").alias("latency_s"))


def nearest_rank(counts: DataFrame, group: str, value: str, fractions: dict[str, tuple[int, int]]
                 ) -> DataFrame:
    """Exact nearest-rank percentiles from per-value counts.

    ``counts`` holds ``group, value, n`` (rows per distinct value).  For each
    ``name: (num, den)`` the result is the smallest value whose cumulative
    count ``c`` satisfies ``c * den >= num * total``; integer arithmetic keeps
    ranks exact.  The running sum is per group over distinct values only.
    """
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("n").over(w)).withColumn(
        "_total", F.sum("n").over(Window.partitionBy(group)))
    return cum.groupBy(group).agg(
        F.max("_total").cast("bigint").alias("n"),
        *[F.min(F.when(F.col("_cum") * den >= F.col("_total") * num, F.col(value)))
          .cast("bigint").alias(name) for name, (num, den) in fractions.items()])


def open_latency_percentiles(rollup: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of open latency per message.

    Latencies are first counted per message and distinct value (a partial
    aggregate), so a message with many opens costs only its distinct
    latencies, never a list of its rows.
    """
    counts = (open_latencies(rollup).groupBy("message_id", "latency_s")
              .agg(F.count(F.lit(1)).alias("n")))
    return nearest_rank(counts, "message_id", "latency_s",
                        {"median_s": (1, 2), "p90_s": (9, 10)})


def approx_open_latency_quantiles(rollup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of open latency per message, with
    rank error about ``1/accuracy`` of the count; memory per group is bounded."""
    lat = open_latencies(rollup)
    q = F.percentile_approx("latency_s", [0.5, 0.9], accuracy)
    return (lat.groupBy("message_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("message_id", "n", F.col("_q")[0].cast("bigint").alias("median_s"),
                    F.col("_q")[1].cast("bigint").alias("p90_s")))


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """Approximate distinct count from a sketch that stays small for small groups.
    ``lg_k`` sets the precision: 14 gives a standard error of about 0.8%."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(lg_k))).cast("double")


def approx_daily_reach(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct contacts per day of ``sent_at`` and message."""
    return (facts.groupBy(F.to_date("sent_at").alias("day"), "message_id")
            .agg(approx_distinct("contact_id", lg_k).alias("reach")))


def approx_campaign_reach(report: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct openers and clickers per campaign code of the report."""
    acting = lambda code: F.when(F.col("action_type_code") == code, F.col("contact_id"))
    return report.groupBy("campaign_cd").agg(
        approx_distinct(acting("OP"), lg_k).alias("openers"),
        approx_distinct(acting("CL"), lg_k).alias("clickers"))


def email_domain(c) -> Column:
    """Lower-case domain part of an email address, NULL when there is no '@'."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.lower(F.trim(c))
    return F.when(text.contains("@"), F.substring_index(text, "@", -1))


def contact_domain_health(contacts: DataFrame, facts: DataFrame,
                          deduped_feed: DataFrame) -> DataFrame:
    """Per email domain of stored contacts: contacts, hard bounces, soft bounces
    and opt-outs of those contacts, and the share of contacts hard-bounced.

    Events are first totalled per contact, then joined to the contact table
    (one row per contact), then summed per domain, so a large domain or a
    busy contact is combined before every shuffle.
    """
    hard = (facts.filter(F.col("activity_type").isin("bounce", "unsubscribe"))
            .groupBy(id_key("contact_id").alias("_ckey"))
            .agg(F.count_if(_is("bounce")).alias("_hard"),
                 F.count_if(_is("unsubscribe")).alias("_unsub")))
    soft = (deduped_feed.filter((F.col("activity_type") == "bounce")
                                & ~F.coalesce(F.col("bounce_type").isin(
                                    "conn_perm", "sub_perm", "content_perm"), F.lit(False))
                                & F.col("contact_id").isNotNull())
            .groupBy(id_key("contact_id").alias("_ckey"))
            .agg(F.count(F.lit(1)).alias("_soft")))
    stored = (contacts.select(id_key("contact_id").alias("_ckey"),
                              email_domain("contact_email").alias("domain"))
              .filter(F.col("domain").isNotNull() & (F.col("domain") != "")))
    per_contact = (stored.join(hard, "_ckey", "left").join(soft, "_ckey", "left")
                   .fillna(0, ["_hard", "_unsub", "_soft"]))
    return (per_contact.groupBy("domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.sum("_hard").cast("bigint").alias("hard_bounces"),
        F.sum("_soft").cast("bigint").alias("soft_bounces"),
        F.sum("_unsub").cast("bigint").alias("opt_outs"),
        F.count_if(F.col("_hard") > 0).cast("bigint").alias("hard_bounced_contacts"))
        .withColumn("hard_bounce_rate",
                    F.col("hard_bounced_contacts") / F.col("contacts")))


def message_daily_activity(facts: DataFrame) -> DataFrame:
    """Per message and event day: sends, opens, clicks and distinct contacts."""
    per_contact = (facts.groupBy("message_id", F.to_date("sent_at").alias("day"), "contact_id")
                   .agg(F.count_if(_is("send")).alias("_s"), F.count_if(_is("open")).alias("_o"),
                        F.count_if(_is("click")).alias("_c")))
    return per_contact.groupBy("message_id", "day").agg(
        F.sum("_s").cast("bigint").alias("sends"), F.sum("_o").cast("bigint").alias("opens"),
        F.sum("_c").cast("bigint").alias("clicks"),
        F.count(F.lit(1)).cast("bigint").alias("contacts"))


def opt_out_latency(rollup: DataFrame) -> DataFrame:
    """Per message, exact nearest-rank median and 90th percentile of whole seconds
    from a contact's first send to its opt-out, over rollup rows with both times
    and the opt-out not before the send."""
    ok = (F.col("sent_at_first").isNotNull() & F.col("unsubscribed_at_last").isNotNull()
          & (F.col("unsubscribed_at_last") >= F.col("sent_at_first")))
    lat = rollup.filter(ok).select(
        "message_id", seconds_between("sent_at_first", "unsubscribed_at_last").alias("latency_s"))
    counts = lat.groupBy("message_id", "latency_s").agg(F.count(F.lit(1)).alias("n"))
    return nearest_rank(counts, "message_id", "latency_s", {"median_s": (1, 2), "p90_s": (9, 10)})
