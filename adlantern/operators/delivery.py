"""Report routing to manager accounts, each of which may access only the accounts in its own hierarchy."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    btrim,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    sort_array,
    split,
    struct,
)

from adlantern.operators.hierarchy import managed_accounts
from adlantern.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from adlantern.sources.scratch import materialize

# Broadcast the routes if their hash table fits within this size; otherwise use a shuffle join.
MAX_BROADCAST_ROUTE_BYTES = 128 << 20
_ENTRY_OVERHEAD_BYTES = 64


def resolve_account_ids(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill null `account_id` values by looking up the row's `ocid`.

    A row without an `account_id` is dropped unless its `ocid` matches exactly one account, because
    guessing could expose it to the wrong manager.
    """
    ocid_lookup = accounts.groupBy("ocid").agg(
        F.min("account_id").alias("account_id"), count("*").alias("n")
    )
    missing_id_df = df.filter("account_id IS NULL").drop("account_id")
    resolved_df = lookup_join(
        missing_id_df, ocid_lookup.filter("n = 1").drop("n"), "ocid", "inner"
    )
    return df.filter("account_id IS NOT NULL").unionByName(resolved_df)


def delivery_routes(accounts: DataFrame) -> DataFrame:
    """Map each managed `account_id` to a `route`: the path of managers that receive its rows, e.g. `1/20/300/`.

    Managers are sorted by account count descending, then by id to break ties, as occur in a cycle. A manager
    therefore receives exactly the rows whose route is prefixed by the route of its own account.
    """
    members = with_group_aggregates(
        managed_accounts(accounts), ["manager_id"], size=count("*")
    )
    sorted_manager_ids = sort_array(collect_set(struct(-col("size"), "manager_id")))[
        "manager_id"
    ]
    route = concat(array_join(sorted_manager_ids.cast("array<string>"), "/"), lit("/"))
    return materialize(members.groupBy("account_id").agg(route.alias("route")))


def managers_on_route() -> Column:
    """Parse `route` into an array of manager ids, top-level manager first."""
    return split(btrim("route", lit("/")), "/").cast("array<bigint>")


def route_reports_to_managers(
    reports: Mapping[str, DataFrame], accounts: DataFrame, routes: DataFrame
) -> DataFrame:
    """Route each report row to every manager at or above its account. Duplicate rows are preserved.

    The result has the `route`, the name of the `report`, the owning `account_id`, and the unchanged
    row as a struct in a column named after the report. All reports share one join with `delivery_routes`.
    """
    tagged_reports = (
        report_df.select(
            lit(name).alias("report"), "account_id", "ocid", struct("*").alias(name)
        )
        for name, report_df in reports.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_reports
    )
    entry_bytes = (
        routes.agg(avg(length("route"))).first()[0] or 0
    ) + _ENTRY_OVERHEAD_BYTES
    routes = broadcast_if_small(routes, int(MAX_BROADCAST_ROUTE_BYTES / entry_bytes))
    routed_df = lookup_join(
        resolve_account_ids(combined_df, accounts), routes, "account_id", "inner"
    )
    return routed_df.select("route", "report", "account_id", *reports)
