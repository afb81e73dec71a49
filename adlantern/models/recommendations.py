"""Interest audience recommendations using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from adlantern.operators.joins import lookup_join, with_group_aggregates
from adlantern.operators.ranking import with_running_totals, top_n_per_group
from adlantern.session import shuffle_partitions

# Weight of the popularity score, which acts as a fallback when there is no affinity signal.
POPULARITY_WEIGHT = 1e-3


def account_interests(criteria: DataFrame, min_interests: int = 3) -> DataFrame:
    """Return each account's interests, with a `hidden` flag marking the evaluation holdout.

    The latest interest is held out for accounts with at least `min_interests` interests.
    """
    interests = (
        criteria.filter(col("criterion_type") == "USER_INTEREST")
        .groupBy("account_id", "criterion_id")
        .agg(F.max("ag_id").alias("ag_id"))
    )
    with_account_stats = with_group_aggregates(
        interests,
        ["account_id"],
        interests=count("*"),
        newest=F.max(struct("ag_id", "criterion_id")),
    )
    held_out = (col("interests") >= min_interests) & (
        col("criterion_id") == col("newest.criterion_id")
    )
    return with_account_stats.select(
        "account_id", "criterion_id", held_out.alias("hidden")
    )


def interest_affinities(interests: DataFrame) -> DataFrame:
    """Compute the affinity from each `criterion_id` to each `neighbour`, summing to 1 per interest.

    Every pair of interests in an account counts as a co-occurrence. The service's catalogue has a few
    hundred interests, which bounds both the per-account set and the partial aggregates each task
    shuffles. Pairs from accounts with many interests are less informative and are down-weighted.
    """
    pairs = (
        interests.groupBy("account_id")
        .agg(collect_set("criterion_id").alias("interests"))
        .select(explode("interests").alias("criterion_id"), "interests")
        .selectExpr(
            "criterion_id",
            "explode(interests) AS neighbour",
            "1 / size(interests) AS weight",
        )
    )
    pair_weights = (
        pairs.filter("neighbour != criterion_id")
        .groupBy("criterion_id", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    return with_group_aggregates(
        pair_weights, ["criterion_id"], outgoing=F.sum("weight")
    ).selectExpr("criterion_id", "neighbour", "weight / outgoing AS affinity")


def recommend_interests(interests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` interests by `score` that each account doesn't already target.

    Scores sum the affinities from the account's existing interests. For an account with k interests,
    the `top_n` + k most popular are also candidates, so the list is full whenever enough exist.
    """
    # Repartition this small input across all tasks first, because the join fans out its rows.
    repartitioned = interests.repartition(
        shuffle_partitions(interests.sparkSession), "account_id"
    )
    related = lookup_join(
        repartitioned, interest_affinities(interests), "criterion_id", "inner"
    ).selectExpr("account_id", "neighbour AS criterion_id", "affinity AS score")
    popularity = interests.groupBy("criterion_id").agg(count("*").alias("accounts"))
    popularity_ranks = with_running_totals(
        popularity, [], [desc("accounts"), "criterion_id"], rank=lit(1)
    )
    candidate_ranks = (
        interests.groupBy("account_id")
        .agg(sequence(lit(1), count("*") + top_n).alias("ranks"))
        .select("account_id", explode("ranks").alias("running_rank"))
    )
    popular = lookup_join(
        candidate_ranks, popularity_ranks, "running_rank", "inner"
    ).select(
        "account_id",
        "criterion_id",
        (POPULARITY_WEIGHT / col("running_rank")).alias("score"),
    )
    candidates = (
        related.unionByName(popular)
        .unionByName(interests, allowMissingColumns=True)
        .groupBy("account_id", "criterion_id")
        .agg(
            F.round(F.sum("score"), 9).alias("score"),
            bool_or(col("score").isNull()).alias("targeted"),
        )
        .filter("NOT targeted")
    )
    top_candidates = top_n_per_group(
        candidates, ["account_id"], [desc("score"), "criterion_id"], top_n
    )
    return top_candidates.select("account_id", "place", "criterion_id", "score")


def audience_recommendations(criteria: DataFrame, top_n: int = 10) -> DataFrame:
    """Return recommendations trained without the holdout interests; `was_hidden` flags holdout hits."""
    interests = account_interests(criteria)
    recommendations = recommend_interests(
        interests.filter("NOT hidden").drop("hidden"), top_n
    )
    return recommendations.join(
        interests.filter("hidden"), ["account_id", "criterion_id"], "left"
    ).select(*recommendations.columns, col("hidden").isNotNull().alias("was_hidden"))
