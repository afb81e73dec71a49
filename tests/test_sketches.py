"""Tests that approximate results match exact results within their stated error bounds."""

import math

import pytest

from adlantern.operators.benchmarks import (
    estimate_active_assets,
    daily_activity_sketches,
)
from adlantern.plain_sql import plain_sql
from adlantern.plans.creatives import approx_active_assets, approx_cpc_benchmarks
from adlantern.sources.tables import StoredTable
from tests.compare import sort_rows, rows_of, run_sql


@pytest.fixture(params=["messy", "sample"])
def exports(request, messy_dir, data_dir):
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def test_active_asset_estimates_are_within_five_percent(spark, exports, tmp_path):
    estimates = rows_of(approx_active_assets(spark, exports, str(tmp_path)))
    exact_rows = sort_rows(run_sql(exports, plain_sql("exact_active_assets"))[1])
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.05) for row in exact_rows
    ]
    assert StoredTable(
        spark, f"{tmp_path}/summaries/daily_activity"
    ).read().count() == len(exact_rows)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    asset_days_df = spark.range(900_000).selectExpr(
        "'VIDEO' AS channel_type",
        "date_add(DATE'2024-06-01', CAST(id DIV 300000 AS INT)) AS date",
        "id % 400000 AS asset_id",
        "id % 7 AS campaign_id",
        "1 AS impressions",
    )
    sketches_df = daily_activity_sketches(asset_days_df)
    assert all(len(sketch) < 33_000 for (sketch,) in rows_of(sketches_df, "assets"))
    assert rows_of(estimate_active_assets(sketches_df))[-1][2:] == pytest.approx(
        (300_000, 400_000, 7), rel=0.03
    )


def test_cpc_percentile_rank_error_is_within_one_percent(spark, exports):
    estimates = rows_of(approx_cpc_benchmarks(spark, exports))
    exact_rows = sort_rows(run_sql(exports, plain_sql("sorted_click_costs"))[1])
    assert [row[:3] for row in estimates] == [
        (group_key, month, len(costs)) for group_key, month, costs in exact_rows
    ]
    for estimate, (*_, costs) in zip(estimates, exact_rows):
        for quantile, value in zip((0.25, 0.5, 0.75, 0.95), estimate[3:]):
            lower_bound = costs[max(math.floor((quantile - 0.01) * len(costs)) - 1, 0)]
            upper_bound = costs[
                min(math.ceil((quantile + 0.01) * len(costs)), len(costs) - 1)
            ]
            assert lower_bound - 1e-9 <= value <= upper_bound + 1e-9
