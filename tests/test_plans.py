"""Tests that physical plans include the optimizations needed for large, skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adlantern.jobs import all_jobs
from adlantern.operators.joins import broadcast_if_small, lookup_join
from adlantern.plans.catalog import Catalog

REPORTS = (
    "campaign_data",
    "enriched_counts",
    "account_conversion_action",
    "audience_performance",
    "assets_performance",
    "budget_ranking",
)


@pytest.fixture
def catalog(spark, messy_dir):
    return Catalog(spark, messy_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_lookup_join_splits_skewed_partition_between_aggregations(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    fact_df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(2_000).groupBy((col("id") % 1000).alias("key")).count()

    def get_final_plan(joined_df):
        aggregated_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        aggregated_df.toArrow()
        return plan_of(aggregated_df)

    assert "skew=true" not in get_final_plan(fact_df.join(lookup_df, "key", "left"))
    assert "skew=true" in get_final_plan(lookup_join(fact_df, lookup_df, "key"))


def test_scan_pushes_down_date_filter_and_prunes_columns(catalog, plan_of):
    plan = plan_of(catalog.settings.select("campaign_troas"), "formatted")
    assert (
        "GreaterThanOrEqual(date,2024-04-02), LessThanOrEqual(date,2024-06-30)" in plan
    )
    assert "date:date,campaign_bid:struct<troas:double>,fetched_at" in plan.replace(
        "channel_type:string,", ""
    )


def test_video_job_prunes_unused_creative_columns(catalog, plan_of):
    schemas = " ".join(
        re.findall(r"ReadSchema: .*", plan_of(catalog.slot_ratios, "formatted"))
    )
    assert "video_ad:struct<videos:array<struct<asset:string>>>" in schemas
    assert "multi_asset_ad" not in schemas


def test_partial_deduplication_runs_before_shuffle(catalog, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(catalog.current("asset_days")),
    )


@pytest.mark.parametrize("report", REPORTS)
def test_reports_require_no_broadcasts_cross_joins_or_python_udfs(
    catalog, like_a_cluster, plan_of, report
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow", plan_of(getattr(catalog, report))
    )


def test_ids_are_broadcast_only_within_row_limit(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    plans = (
        plan_of(
            lookup_join(spark.range(99), broadcast_if_small(spark.range(n), 10), "id")
        )
        for n in (10, 11)
    )
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize(
    ("job", "export", "scans"),
    [
        ("campaign_data", "campaign_days", 2),
        ("insights_daily_append", "campaign_days", 1),
        ("account_scorecard", "campaign_days", 1),
        ("enrich_video_counts", "ad_group_ads", 1),
        ("daily_refresh_run", "video_responses", 1),
    ],
)
def test_jobs_avoid_redundant_export_scans(
    spark, messy_dir, configure, monkeypatch, job, export, scans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    output_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        output_dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    output_dfs.append(all_jobs()[job](spark, messy_dir))
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in output_dfs
    )
    assert plans.count(f"{messy_dir}/{export}.parquet") == scans
