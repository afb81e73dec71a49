"""Account-level enrichment: deep links and currency conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_element_at

from adlantern.functions import units, usd
from adlantern.operators.joins import lookup_join


def attach_account_links(
    df: DataFrame, links: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the account's `ocid`. With `how="inner"`, accounts without a link are dropped."""
    return lookup_join(
        df, links.withColumnRenamed("customer_id", "account_id"), "account_id", how
    )


def attach_rates(df: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the exchange `rate` in account currency units per USD; null if it is unknown or 0.

    `rates` is a single snapshot from the exchange rate service, so its size is independent of the
    number of accounts. It is sent to every task as a map to avoid shuffling accounts on the
    low-cardinality currency key.
    """
    rate_map = (
        rates.filter("rate != 0")
        .groupBy("target_currency")
        .agg(F.max("rate").alias("rate"))
        .selectExpr("map_from_entries(collect_list(struct(target_currency, rate)))")
    )
    rate = try_element_at(rate_map.scalar(), "currency_code")
    return lookup_join(
        df, customers.select("account_id", rate.alias("rate")), "account_id"
    )


def convert_currency(
    df: DataFrame, customers: DataFrame, rates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Convert columns from micros to USD using one rate for all dates; null if the rate is missing."""
    usd_cols = {column: usd(column) for column in columns}
    return attach_rates(df, customers, rates).withColumns(usd_cols).select(*df.columns)


def micros_to_units(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns from micros to units of the account's currency."""
    return df.withColumns({column: units(column) for column in columns})
