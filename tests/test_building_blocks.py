"""Test the distributed algorithms against brute-force results, with rows spread across many tasks."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from adlantern.operators.budgets import allocate_budgets
from adlantern.operators.graphs import find_ancestors, connected_components
from adlantern.operators.overlap import audience_overlap, find_near_duplicate_campaigns
from adlantern.operators.ranking import with_running_totals, top_n_per_group
from tests.builders import ad_row, make_export_df, make_df, asset_refs
from tests.compare import assert_same_rows, sort_rows, rows_of

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def amounts():
    """Return (team, id, amount) rows with one heavily skewed team key and one null key."""
    rng = Random(3)
    return [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), row_id, rng.randint(-5, 9))
        for row_id in range(4000)
    ]


def group_by_team(rows):
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def test_running_totals_per_group(amounts):
    df = make_df("team string, id int, amount int", amounts)
    expected = [
        (*row, running_total, sum(amount for *_, amount in group))
        for group in group_by_team(amounts)
        for row, running_total in zip(group, accumulate(amount for *_, amount in group))
    ]
    assert_same_rows(
        rows_of(with_running_totals(df, ["team"], ["id"], amount=col("amount"))),
        expected,
    )


def test_running_totals_assign_global_row_numbers(spark):
    numbered_df = with_running_totals(spark.range(1000), [], [desc("id")], rows=lit(1))
    assert rows_of(numbered_df) == [
        (row_id, 1000 - row_id, 1000) for row_id in range(1000)
    ]


@pytest.mark.parametrize("size", [3, 1500])
def test_top_n_per_group(amounts, size):
    top_df = top_n_per_group(
        make_df("team string, id int, amount int", amounts),
        ["team"],
        [desc("amount"), "id"],
        size,
    )
    expected = [
        (*row, rank)
        for group in group_by_team(amounts)
        for rank, row in enumerate(sorted(group, key=lambda row: -row[2])[:size], 1)
    ]
    assert_same_rows(rows_of(top_df), expected)


def test_find_ancestors_handles_deep_chains_and_cycles():
    parents = {node: node + 1 for node in range(20)}
    parents |= {20: 14, 30: 30, 31: 30, 40: 41, 41: 40, 50: None, 51: 50, 60: 99}
    expected = []
    for node in parents:
        path = [node]
        while (parent := parents.get(path[-1])) not in (None, *path):
            expected.append((node, parent, len(path)))
            path.append(parent)
    assert_same_rows(
        rows_of(find_ancestors(make_df("node bigint, parent bigint", parents.items()))),
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [1, 10_000])
def test_connected_components_handles_long_chain_large_star_and_small_components(
    edges_per_task,
):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1400)] + [
        (leaf, 1000) for leaf in range(1400, 1800)
    ]
    others = [(-1, -1), (5000, 5001), (5001, 5000), (5000, 5001)]
    components = defaultdict(list)
    for node, component_id in rows_of(
        connected_components(
            make_df("source bigint, target bigint", chain + star + others),
            edges_per_task,
        )
    ):
        components[component_id].append(node)
    assert sorted(components.values()) == [
        [-1],
        list(range(151)),
        list(range(1000, 1800)),
        [5000, 5001],
    ]


@pytest.fixture(scope="module")
def item_sets():
    """Return item sets for 60 campaigns, including near and exact duplicates. All contain item 0."""
    rng = Random(5)
    base_sets = [set(rng.sample(range(1, 60), size)) for size in (1, 2, 3, 4, 6, 9, 14)]
    return {
        campaign: {0}
        | (rng.choice(base_sets) ^ set(rng.sample(range(1, 60), rng.randint(0, 4))))
        for campaign in range(60)
    }


@pytest.mark.parametrize("similarity", [0.5, 0.7])
def test_finds_all_near_duplicate_pairs(item_sets, similarity):
    ads = [
        ad_row(
            campaign,
            campaign_id=campaign,
            video_ad={"videos": asset_refs(*items), "logo_images": asset_refs(0)},
        )
        for campaign, items in item_sets.items()
    ]
    expected = [
        (1, campaign_a, campaign_b, len(a & b), len(a & b) / len(a | b))
        for (campaign_a, a), (campaign_b, b) in combinations(item_sets.items(), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= similarity
    ]
    assert expected
    pairs_df = find_near_duplicate_campaigns(
        make_export_df("ad_group_ads", ads), similarity, band_size=4
    )
    assert_same_rows(rows_of(pairs_df), expected)


def test_large_duplicate_groups_emit_each_pair_once():
    asset_sets = {
        0: asset_refs(1, 2, 3, 4),
        1: asset_refs(4, 3, 2, 5),
        2: asset_refs(1, 8, 9),
    }
    ads = [
        ad_row(i, campaign_id=i, video_ad={"videos": asset_sets[i % 3]})
        for i in range(900)
    ]
    grouped_pairs = find_near_duplicate_campaigns(
        make_export_df("ad_group_ads", ads)
    ).groupBy("jaccard")
    counts_df = grouped_pairs.agg(
        count("*"), count_distinct("campaign_a", "campaign_b")
    )
    assert rows_of(counts_df) == [(0.6, 90_000, 90_000), (1.0, 134_550, 134_550)]


def test_audience_overlap_emits_each_pair_once_across_bands(item_sets):
    criteria = [
        (item, campaign, campaign, 1, "USER_LIST", "ENABLED")
        for campaign, items in item_sets.items()
        for item in items
    ]
    expected = [
        (1, campaign_a, campaign_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (campaign_a, a), (campaign_b, b) in combinations(item_sets.items(), 2)
    ]
    assert_same_rows(
        rows_of(
            audience_overlap(make_export_df("ad_group_criteria", criteria), band_size=7)
        ),
        expected,
    )


def test_budget_allocation_matches_binary_search_on_price():
    rng = Random(7)
    large = [
        (1, campaign, rng.uniform(20, 400), float(rng.choice([0, 1, 5, 5, 40])))
        for campaign in range(300)
    ]
    low_budget = [(2, 1, 30.0, 9.0), (2, 2, 150.0, 0.0)]
    no_conversions = [(3, 1, 100.0, 0.0), (3, 2, 500.0, 0.0)]
    budget = sum(row[2] for row in large)
    low = 0.0
    high = 1e6
    for _ in range(100):
        price = (low + high) / 2
        low, high = (
            (price, high)
            if sum(max(100, price * row[3]) for row in large) < budget
            else (low, price)
        )
    expected = [(*row, max(100.0, price * row[3])) for row in large]
    expected += [(*row, 90.0) for row in low_budget] + [
        (*row, 300.0) for row in no_conversions
    ]
    assert 0 < Counter(row[-1] for row in expected)[100.0] < len(large)

    schema = "account_id int, campaign_id int, budget_usd double, conversions double"
    assert_same_rows(
        rows_of(allocate_budgets(make_df(schema, large + low_budget + no_conversions))),
        expected,
    )
