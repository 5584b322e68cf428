"""Physical plans: predicates reach the Parquet scan, only needed columns are
read, and no Python UDF runs in the core jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.operators import components, people, reach
from mailtrail.plans import jobs
from mailtrail.sources import sinks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_window_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(jobs.read_activity_feed(spark, sf001))
    assert "PushedFilters: [IsNotNull(activity_at)" in plan or "GreaterThanOrEqual(activity_at" in plan
    assert "In(activity_type" in plan


def test_report_reads_only_needed_contact_columns(spark, sf001):
    plan = _plan(jobs.response_report(spark, sf001))
    contact_scans = [line for line in plan.splitlines()
                     if "contacts.parquet" in line or "ReadSchema: struct<contact_id:string,contact_email" in line]
    assert contact_scans
    assert "first_name" not in plan and "customer_number" not in plan


@pytest.mark.parametrize("name", ["ingest_activity_window", "response_report",
                                  "engagement_rollup", "reporting_rollup", "message_funnel",
                                  "campaign_response_summary", "open_latency_percentiles",
                                  "classify_runs", "contact_backlog", "suppression_list",
                                  "reject_reason_report", "upsert_activity_counters"])
def test_no_python_udf(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), name


def test_no_explicit_broadcast_hints(spark, sf001):
    plan = jobs.response_report(spark, sf001)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in plan.lower()


def test_stored_facts_are_pruned_by_month(spark, sf0001, tmp_path):
    from mailtrail.operators.report import report_actions
    from mailtrail.plans.ingest import activity_facts, delivery_facts
    from mailtrail.sources.sinks import write_monthly
    from mailtrail.sources.tables import Tables
    t = Tables(spark, sf0001)
    path, fpath = str(tmp_path / "facts"), str(tmp_path / "fwd")
    write_monthly(activity_facts(t.activity_feed, t.contact_directory, t.messages), path,
                  "sent_at", ["activity_id"])
    write_monthly(delivery_facts(t.delivery_feed), fpath, "start", ["delivery_id", "contact_id"])
    actions = report_actions(spark.read.parquet(path), spark.read.parquet(fpath),
                             "2024-02-14", "2024-02-15")
    plan = _plan(actions)
    assert plan.count("PartitionFilters: [") >= 2
    assert "PartitionFilters: []" not in plan


@pytest.fixture
def small_skew(spark):
    """Broadcasts off and skew thresholds scaled to the size of test tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        # A partition is split between map tasks, so the small tables need several.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
        "spark.sql.shuffle.partitions": "32",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_contact_is_split_when_contacts_are_not_broadcast(spark, sf001, small_skew):
    """The report's join of facts to contacts splits the partition of the seed-inbox
    contact (about a tenth of all events) across tasks."""
    df = jobs.response_report(spark, sf001, "2024-01-01", "2024-04-01")
    df.collect()
    plan = _plan(df)
    assert "SortMergeJoin" in plan and "skew=true" in plan


def test_hot_node_is_split_in_the_search_for_components(spark, small_skew, monkeypatch):
    """Node 0 has half of all links; the others form pairs."""
    plans, write = [], components._written

    def recorded(df, path):
        if path.endswith("1_large"):
            df.collect()
            plans.append(_plan(df))
        return write(df, path)

    monkeypatch.setattr(components, "_written", recorded)
    i, hot = F.col("id"), F.col("id") < 50_000
    links = spark.range(100_000).select(F.when(hot, i + 1).otherwise(2 * i + 1).alias("a"), F.when(hot, 0).otherwise(2 * i).alias("b"))
    found = components.components(links.repartition(8)).groupBy("component").count()
    assert {(r["count"], r.n) for r in found.groupBy("count").agg(F.count("*").alias("n")).collect()} == {(50_001, 1), (2, 50_000)}
    assert len(plans) == 1 and "skew=true" in plans[0]


def test_narrow_projection_reads_few_columns(spark, sf001):
    df = jobs.read_activity_feed(spark, sf001).select("activity_id", "activity_type")
    schema = [line for line in _plan(df).split(", ") if line.startswith("ReadSchema")]
    assert schema
    read = schema[0]
    assert "activity_id" in read and "activity_type" in read and "activity_at" in read
    assert "contact_id" not in read and "bounce_type" not in read and "landed_at" not in read


def test_rollup_of_facts_reads_the_feed_once(spark, sf001):
    df = jobs.engagement_rollup(spark, sf001)
    df.collect()
    assert _plan(df).split("== Initial Plan ==")[0].count("/activity_feed.parquet") == 1


@pytest.mark.parametrize("job", [jobs.dedupe_activity_feed, jobs.shape_activity_facts])
def test_landings_are_not_sorted_where_they_are_read(spark, sf001, job):
    """A file split holds very many rows; only the partitions after the shuffle are sorted."""
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange hashpartitioning(activity_id")
    assert "Sort" in after and "Sort" not in before


def test_subtotals_of_a_contact_are_not_shuffled(spark):
    rows = spark.range(100).select(F.concat(F.lit("c"), F.col("id") % 40).alias("contact_id"), F.lit("a").alias("campaign_cd"), F.lit("b").alias("cell_cd"),
                                   F.lit("OP").alias("action_type_code"), F.lit("2024-01-05 00:00:00").alias("action_date"))
    cube = reach.response_cube(rows)
    assert {(r.responses, r.contacts) for r in cube.collect()} == {(100, 40)}
    below = cube._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].split("Generate inline")
    assert len(below) == 2 and below[0].count("Exchange") == 1


def test_ranges_read_counts_and_not_contacts(spark, tmp_path, monkeypatch):
    """1,000 contacts on each of three days: few counts, however many ranges ask for them."""
    states, join = [], reach._stored_days
    monkeypatch.setattr(reach, "_stored_days", lambda *given: states.append(given[-1].count()) or join(*given))
    daily = spark.range(3000).select(F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 3).cast("int")).alias("day"),
                                     F.floor(F.col("id") / 3).cast("string").alias("contact_id"), (F.col("id") % 2 == 0).alias("responded"))
    ranges = spark.range(50).select(F.col("id").alias("request_id"), F.lit("2024-03-02").cast("date").alias("range_from"), F.lit("2024-03-04").cast("date").alias("range_to"))
    assert {(r.reach, r.responders) for r in reach.reach_of_ranges(ranges, daily).collect()} == {(1000, 1000)}
    assert len(states) == 1 and states[0] < 20


def test_values_of_one_contact_make_no_links(spark, monkeypatch):
    links, search = [], people.components
    monkeypatch.setattr(people, "components", lambda found: links.append(found.where("a <> b").count()) or search(found))
    updates = spark.range(100).select(F.col("id").alias("update_id"), F.concat(F.lit("c"), F.col("id") + 100).alias("contact_id"),
                                      F.concat(F.lit("mail"), F.greatest("id", F.lit(2)), F.lit("@example.com")).alias("email"), F.lit(None).cast("string").alias("customer_number"))
    found = people.same_person(spark.createDataFrame([], schemas.CONTACTS), updates).groupBy("person_id").count().where("count > 1")
    assert [tuple(r) for r in found.collect()] == [("c100", 3)] and links == [2]


def test_facts_written_again_are_compared_by_their_keys_alone(spark, tmp_path):
    path = str(tmp_path / "facts")
    rows = spark.range(2000).select(F.col("id").alias("key"), F.lit("2024-03-01").cast("timestamp_ntz").alias("at"), F.repeat(F.lit("x"), 50).alias("text"))
    sinks.write_monthly(rows, path, "at", ["key"])
    left = sinks.not_stored(rows.withColumn("year", F.lit(2024)).withColumn("month", F.lit(3)), path, ["key"])
    assert left.count() == 0
    assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
