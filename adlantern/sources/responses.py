"""Parse stored responses from the exchange rate and video APIs.

A response is valid if its status is 200 and its body is a single complete JSON object with the
expected field. Error responses, HTML pages and truncated bodies are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    from_json,
    get,
    length,
    lit,
    schema_of_variant,
    upper,
    when,
)

from adlantern.functions import parse_complete_json

# Longer codes in a response are tokens and commodities, not ISO currencies.
ISO_CODE_LENGTH = 3


def _parse_responses(responses: DataFrame, schema: str) -> DataFrame:
    body = when(col("status_code") == 200, col("body"))
    return responses.select("*", parse_complete_json(body, schema).alias("answer"))


def rate_snapshots(responses: DataFrame, base_currency: str = "usd") -> DataFrame:
    """Return one row per valid rate response: `fetched_at`, `base_currency`, `date` and the `quotes` map."""
    rate_date = col("answer.date")
    quotes = col("answer")[base_currency]
    return (
        _parse_responses(
            responses, f"date string, `{base_currency}` map<string, variant>"
        )
        .filter(quotes.isNotNull())
        .select(
            "fetched_at",
            lit(base_currency.upper()).alias("base_currency"),
            when(
                rate_date.rlike(r"\A\d{4}-\d\d-\d\d\z"), rate_date.try_cast("date")
            ).alias("date"),
            quotes.alias("quotes"),
        )
    )


def unpivot_rates(snapshots: DataFrame, iso_only: bool = True) -> DataFrame:
    """Return one row per snapshot and currency code. Rates that are not JSON numbers become null."""
    quotes = snapshots.select("*", explode("quotes").alias("code", "quote"))
    if iso_only:
        quotes = quotes.filter(length("code") <= ISO_CODE_LENGTH)
    is_number = schema_of_variant("quote").rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return quotes.select(
        "base_currency",
        upper("code").alias("target_currency"),
        when(is_number, col("quote").try_cast("double")).alias("rate"),
        "date",
        "fetched_at",
    )


def parse_exchange_rates(
    responses: DataFrame, base_currency: str = "usd", iso_only: bool = True
) -> DataFrame:
    """Return the rates from the latest valid response, in target currency units per base unit."""
    latest_snapshot = (
        rate_snapshots(responses, base_currency).orderBy(desc("fetched_at")).limit(1)
    )
    return unpivot_rates(latest_snapshot, iso_only).drop("fetched_at")


def parse_video_metadata(responses: DataFrame) -> DataFrame:
    """Parse the metadata in each video API response.

    Columns: `video_id`, `fetched_at`, `status_code`, `body`, whether the response is `usable`,
    whether the video was `found`, and the `width` and `height` of the first item's player.
    """
    items = col("answer.items")
    first_item = from_json(
        get(items, 0), "player struct<embedWidth string, embedHeight string>"
    )
    return (
        _parse_responses(responses, "items array<string>")
        .withColumn("first_item", first_item)
        .select(
            *responses.columns,
            items.isNotNull().alias("usable"),
            (array_size(items) > 0).alias("found"),
            _parse_pixels(col("first_item.player.embedWidth")).alias("width"),
            _parse_pixels(col("first_item.player.embedHeight")).alias("height"),
        )
    )


def _parse_pixels(size: Column) -> Column:
    """Parse a pixel size given as quoted or unquoted digits. Any other value becomes null."""
    return when(size.rlike(r"\A[0-9]+\z"), size.try_cast("bigint"))
