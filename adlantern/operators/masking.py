"""Mask names for demos. IDs and metrics are unchanged, so this does not anonymize the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring, when

# The mask that replaces the middle of each value, by column.
COLUMN_MASKS = {
    "account_name": "xxxxx",
    "audience_name": "xxxxx",
    "campaign_name": "yyyyyyyyyyy",
}


def mask_names(report: DataFrame, masks: Mapping[str, str] = COLUMN_MASKS) -> DataFrame:
    """Mask each name, keeping only its first two characters and its last.

    Columns missing from the report are skipped. Rows with a null account name are left unchanged.
    """

    def mask_column(name: str) -> Column:
        masked = concat(substring(name, 1, 2), lit(masks[name]), substring(name, -1, 1))
        return (
            when(col("account_name").isNull(), col(name)).otherwise(masked).alias(name)
        )

    return report.select(
        *(mask_column(name) if name in masks else name for name in report.columns)
    )
