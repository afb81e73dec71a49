"""Test that models return the expected rows, beat baselines on held-out days and don't leak future data."""

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from adlantern.models import budget_risk, click_rate, forecast, lift, recommendations
from adlantern.models.segments import FEATURES
from adlantern.plain_sql import plain_sql
from adlantern.plans import models
from adlantern.plans.catalog import Catalog
from adlantern.sources.scratch import materialize
from tests.builders import MILLION, day, make_df
from tests.compare import assert_matches_sql, assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize(
    ("job", "statement", "output", "highest"),
    [
        (models.spend_forecast, "forecast_days", "predicted_cost", 1e12),
        (models.asset_ctr_model, "assets_to_score", "predicted_ctr", 1),
        (models.budget_limit_risk, "budget_limit_outcomes", "risk", 1),
        (models.account_segments, "account_features", "segment", 4),
    ],
)
def test_every_row_has_prediction_in_range(
    spark, messy_dir, job, statement, output, highest
):
    result_df = materialize(job(spark, messy_dir))
    assert_matches_sql(result_df.drop(output), messy_dir, plain_sql(statement))
    predictions = rows_of(result_df, output)
    assert predictions
    assert all(0 <= value <= highest for (value,) in predictions)


def test_forecast_beats_recent_mean_baseline(spark, sample_dir):
    forecast_df = models.spend_forecast(spark, sample_dir).where(
        "actual_cost IS NOT NULL AND baseline_cost > 0"
    )
    row_count, model_error, baseline_error = forecast_df.selectExpr(
        "count(*)",
        "avg(abs(predicted_cost - actual_cost) / baseline_cost)",
        "avg(abs(baseline_cost - actual_cost) / baseline_cost)",
    ).first()
    assert row_count >= 300
    assert model_error <= 0.95 * baseline_error


@pytest.mark.parametrize(("later_cost", "expected"), [(10, 10.0), (40, 40.0)])
def test_forecast_learns_whether_spend_scales_with_budget(later_cost, expected):
    before = [
        (1, 10, day(offset), 20 * MILLION, 10 * MILLION) for offset in range(-27, -6)
    ]
    after = [
        (1, 10, day(offset), 80 * MILLION, later_cost * MILLION)
        for offset in range(-6, 1)
    ]
    schema = "account_id bigint, campaign_id bigint, date date, budget_amount bigint, cost bigint"
    forecast_df = forecast.spend_forecast(
        make_df(schema, before + after), known_through=day(0)
    )
    assert_same_rows(rows_of(forecast_df, "predicted_cost"), [(expected,)] * 7)


def test_ctr_model_beats_constant_baseline(spark, sample_dir):
    [(baseline_ctr,)] = run_sql(
        sample_dir,
        f"SELECT sum(clicks) / sum(impressions) FROM ({plain_sql('current_asset_days')})"
        " WHERE date <= '2024-06-16' AND impressions > 0 AND clicks BETWEEN 0 AND impressions",
    )[1]
    assets = models.asset_ctr_model(spark, sample_dir).toPandas()
    model_error, baseline_error = (
        (assets.clicks - assets.impressions * ctr).abs().sum()
        for ctr in (assets.predicted_ctr, baseline_ctr)
    )
    assert not assets.seen_before.all()
    assert model_error <= 0.7 * baseline_error


def test_budget_risk_ranks_limited_campaigns_first(spark, sample_dir):
    predictions = models.budget_limit_risk(spark, sample_dir).toPandas()
    num_positive = predictions.limited_next_week.sum()
    num_negative = (~predictions.limited_next_week).sum()
    auc = (
        predictions.risk.rank()[predictions.limited_next_week].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert min(num_positive, num_negative) >= 50
    assert auc >= 0.88


def replace_future_values(df, cutoff, **replacements):
    """Overwrite the given columns in all rows dated after `cutoff`."""
    is_future = col("date") > cutoff
    return df.withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )


def test_future_costs_do_not_leak_into_forecast(spark, messy_dir):
    daily_df = Catalog(spark, messy_dir).campaign_days
    cutoff = date(2024, 6, 23)
    modified_df = replace_future_values(daily_df, cutoff, cost=1, budget_amount=1)
    assert_same_rows(
        *(
            rows_of(forecast.spend_forecast(df, cutoff).drop("actual_cost"))
            for df in (daily_df, modified_df)
        )
    )


def test_future_clicks_do_not_leak_into_predicted_ctr(spark, messy_dir):
    daily_df = (
        Catalog(spark, messy_dir).current("asset_days").where("clicks <= impressions")
    )
    cutoff = date(2024, 6, 16)
    modified_df = replace_future_values(
        daily_df, cutoff, clicks=0, impressions=col("impressions") * 9
    )
    predictions = (
        click_rate.asset_ctr_model(df, cutoff).drop("impressions", "clicks")
        for df in (daily_df, modified_df)
    )
    assert_same_rows(*map(rows_of, predictions))


def test_future_data_does_not_leak_into_budget_risk(spark, messy_dir):
    daily_df = Catalog(spark, messy_dir).campaign_days
    cutoff = date(2024, 6, 17)
    modified_df = replace_future_values(
        daily_df, cutoff, cost=1, bidding_strategy_system_status="LIMITED_BY_BUDGET"
    )
    risk_dfs = (
        budget_risk.budget_limit_risk(df, date(2024, 6, 9), cutoff, cutoff)
        for df in (daily_df, modified_df)
    )
    original_risks, modified_risks = (
        dict(rows_of(df, "campaign_id", "risk")) for df in risk_dfs
    )
    assert original_risks == pytest.approx(modified_risks)


@pytest.mark.parametrize("size", ["messy", "sample"])
def test_practice_lift_matches_least_squares_on_all_campaigns(
    spark, messy_dir, sample_dir, size
):
    exports_dir = messy_dir if size == "messy" else sample_dir
    columns, rows = run_sql(exports_dir, plain_sql("campaign_practices"))
    campaigns = pd.DataFrame(rows, columns=columns).assign(intercept=True)
    design_matrix = campaigns[["intercept", *lift.PRACTICES]].astype(float)
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, campaigns.log_cpa)
    expected_coefficients = coefficients.tolist() if rank == 5 else [None] * 5
    expected = list(
        zip(
            design_matrix.columns,
            expected_coefficients,
            design_matrix.sum().astype(int).tolist(),
        )
    )
    assert_same_rows(rows_of(models.best_practice_lift(spark, exports_dir)), expected)


def test_collinear_practices_produce_null_coefficients():
    practice_schema = ", ".join(f"{name} boolean" for name in lift.PRACTICES)
    campaigns = [
        (bool(n & 1), bool(n & 1), bool(n & 2), bool(n & 4), float(n)) for n in range(8)
    ]
    lift_df = lift.best_practice_lift(
        make_df(f"{practice_schema}, log_cpa double", campaigns)
    )
    assert rows_of(lift_df, "coefficient", "campaigns") == [(None, 4)] * 4 + [(None, 8)]


def test_segments_are_compact_and_converged(spark, sample_dir):
    accounts = models.account_segments(spark, sample_dir).toPandas()
    features = accounts[list(FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(accounts.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[accounts.index, accounts.segment].sum()
        <= 0.4 * (standardized**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == accounts.segment).mean() >= 0.95


def get_account_interests(exports_dir):
    """Return each account's observed interests and its held-out interest."""
    observed, held_out = defaultdict(set), {}
    for account_id, criterion_id, is_held_out in run_sql(
        exports_dir, plain_sql("account_interests")
    )[1]:
        if is_held_out:
            held_out[account_id] = criterion_id
        else:
            observed[account_id].add(criterion_id)
    return observed, held_out


def test_recommends_up_to_ten_new_interests_per_account(spark, messy_dir):
    observed, held_out = get_account_interests(messy_dir)
    result = rows_of(models.audience_recommendations(spark, messy_dir))
    for account_id, interests in observed.items():
        candidates = set().union(*observed.values()) - interests
        rows = [row[1:] for row in result if row[0] == account_id]
        recommended = {row[1] for row in rows}
        scores = [row[2] for row in rows]
        assert [row[0] for row in rows] == list(range(1, min(10, len(candidates)) + 1))
        assert len(recommended & candidates) == len(rows)
        assert scores == sorted(scores, reverse=True)
        assert {row[1] for row in rows if row[3]} == recommended & {
            held_out.get(account_id)
        }


def test_recommendations_beat_popularity_baseline_on_held_out_interests(
    spark, sample_dir
):
    observed, held_out = get_account_interests(sample_dir)
    popularity = Counter(
        interest for interests in observed.values() for interest in interests
    )
    ranked_interests = sorted(
        popularity, key=lambda interest: (-popularity[interest], interest)
    )
    baseline_hits = sum(
        interest
        in [
            candidate
            for candidate in ranked_interests
            if candidate not in observed[account_id]
        ][:10]
        for account_id, interest in held_out.items()
    )
    model_hits = (
        models.audience_recommendations(spark, sample_dir).where("was_hidden").count()
    )
    assert len(held_out) >= 300
    assert model_hits >= 1.5 * baseline_hits


def test_affinities_include_all_pairs_for_account_with_many_interests():
    interests = {1: range(70), 2: (0, 69, 80), 3: (90,)}
    weights = defaultdict(Counter)
    for account_interests in interests.values():
        for src, dst in permutations(account_interests, 2):
            weights[src][dst] += 1 / len(account_interests)
    interests_df = make_df(
        "account_id long, criterion_id long",
        [(n, item) for n in interests for item in interests[n]],
    )
    assert_same_rows(
        rows_of(recommendations.interest_affinities(interests_df)),
        [
            (src, dst, edges[dst] / edges.total())
            for src, edges in weights.items()
            for dst in edges
        ],
    )
