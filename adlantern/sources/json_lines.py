"""Incremental loading of JSON Lines exports, with a quarantine table for invalid lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from adlantern.functions import parse_complete_json
from adlantern.session import run_concurrently
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.scratch import materialize
from adlantern.sources.streams import (
    process_available_batches,
    create_file_stream_reader,
)
from adlantern.sources.tables import StoredTable


class LoadResult(NamedTuple):
    """All rows loaded and all lines quarantined so far."""

    rows: DataFrame
    quarantine: DataFrame


def parse_lines(lines: DataFrame, export: str) -> DataFrame:
    """Parse each valid `line` into `record`, keeping the raw text only for invalid lines.

    A valid line is one complete JSON object whose fields match the export's declared types and
    whose key, owner and fetch timestamp columns are non-null.
    """
    key_cols, schema, required_cols = EXPORTS[export]
    is_valid = expr(
        " AND ".join(
            f"record.{column} IS NOT NULL" for column in key_cols + required_cols
        )
    )
    return lines.select(
        "*", parse_complete_json("line", schema).alias("record")
    ).withColumns(
        {"line": when(~is_valid, col("line")), "record": when(is_valid, col("record"))}
    )


def load_json_exports(
    spark: SparkSession, landing_dir: str, out_dir: str, export: str = "campaign_days"
) -> LoadResult:
    """Incrementally load new files from `<landing_dir>/fetch_date=<day>/`.

    Valid lines go to `<out_dir>/loaded/<export>`, partitioned by `date`, or by `fetch_date` if the
    export's key has no `date`. Invalid lines go to `<out_dir>/quarantine/<export>_lines` with their
    raw text and source file. The streaming checkpoint tracks processed files and each table records
    its last batch ID, so reruns and restarts are idempotent.
    """
    lines = (
        create_file_stream_reader(spark)
        .load(str(landing_dir), "text", "value string, fetch_date date")
        .selectExpr("value AS line", "_metadata.file_path AS source_file", "fetch_date")
    )
    parsed = parse_lines(lines, export)
    partition_col = "date" if "date" in EXPORTS[export].key else "fetch_date"
    tables = (
        StoredTable(spark, f"{out_dir}/loaded/{export}", partition_col).create(
            _split_valid_and_quarantined(parsed).rows.schema
        ),
        StoredTable(spark, f"{out_dir}/quarantine/{export}_lines").create(lines.schema),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = dict(
            zip(tables, _split_valid_and_quarantined(materialize(batch_df)))
        )
        pending_tables = [
            table for table in tables if table.notes().get("batch") != batch_id
        ]
        run_concurrently(
            spark,
            lambda table: table.append(new_rows[table], batch=batch_id),
            pending_tables,
        )

    process_available_batches(
        parsed, write_batch, f"{out_dir}/streams/load_{export}/progress"
    )
    return LoadResult(*(table.read() for table in tables))


def _split_valid_and_quarantined(parsed: DataFrame) -> LoadResult:
    return LoadResult(
        parsed.filter("line IS NULL").select("record.*", "fetch_date"),
        parsed.filter("line IS NOT NULL").drop("record"),
    )


def campaign_load_summary(result: LoadResult) -> DataFrame:
    """Summarize loaded and quarantined row counts and campaign metrics per fetch date."""
    loaded_df = result.rows.select(
        "fetch_date", "campaign_id", "campaign_name", "shopping.merchant_id", "cost"
    )
    per_campaign = (
        loaded_df.unionByName(
            result.quarantine.select("fetch_date"), allowMissingColumns=True
        )
        .groupBy("fetch_date", "campaign_id", "campaign_name")
        .agg(
            count("campaign_id").alias("loaded"),
            count("*").alias("lines"),
            count("merchant_id").alias("feed_rows"),
            F.sum("cost").alias("cost"),
        )
    )
    return per_campaign.groupBy("fetch_date").agg(
        F.sum("loaded").alias("loaded_rows"),
        F.sum(col("lines") - col("loaded")).alias("quarantined_rows"),
        count_distinct("campaign_id").alias("campaigns"),
        count_distinct("campaign_name").alias("campaign_names"),
        F.sum("feed_rows").alias("feed_rows"),
        F.sum("cost").alias("cost"),
    )
