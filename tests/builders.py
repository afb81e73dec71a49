"""Builders for small test inputs. Rows are dicts, and omitted fields default to null."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adlantern.sources.schemas import EXPORTS

DAY = date(2024, 6, 10)
LIVE = {"channel_type": "DEMAND_GEN", "campaign_status": "ENABLED"}
MILLION = 1_000_000


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows given as dicts or tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(ddl: str, rows) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


def make_export_df(name: str, rows) -> DataFrame:
    """Build a DataFrame with the schema of the named export."""
    return make_df(EXPORTS[name].schema, rows)


def write_exports(folder: Path, **tables) -> str:
    """Write all exports to a folder and return its path. Omitted exports are written as empty tables."""
    for name in EXPORTS:
        append_export_file(folder, name, tables.get(name, []))
    return str(folder)


def append_export_file(folder: Path, name: str, rows) -> None:
    """Append the rows to an export as a new Parquet file."""
    export_dir = Path(folder, f"{name}.parquet")
    export_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(export_dir.iterdir()))
    pq.write_table(
        make_arrow_table(EXPORTS[name].schema, rows),
        export_dir / f"delivery-{file_index}.parquet",
    )


def day(offset: int) -> date:
    """Return the date `offset` days from `DAY`, which is near the middle of the default period's last month."""
    return DAY + timedelta(offset)


def default_fetch_time(report_date: date, lag_days: int = 1) -> datetime:
    """Return the typical fetch timestamp for a report date."""
    return datetime.combine(report_date + timedelta(lag_days), time(4))


def daily_row(**fields) -> dict:
    """Build a row for any daily export, defaulting to live campaign 10 in account 1."""
    report_date = fields.get("date", DAY)
    defaults = {
        "account_id": 1,
        "campaign_id": 10,
        "date": report_date,
        "fetched_at": default_fetch_time(report_date),
    }
    return defaults | LIVE | fields


def ad_row(aga_id: int, **fields) -> dict:
    """Build a row for an enabled ad in ad group 100 of live campaign 10."""
    ids = {"aga_id": aga_id, "ag_id": 100, "campaign_id": 10, "account_id": 1}
    return ids | {"ad_status": "ENABLED"} | LIVE | fields


def lookalike(criterion_id: int, **fields) -> dict:
    """Build a row for an enabled lookalike audience in ad group 100."""
    ids = {
        "criterion_id": criterion_id,
        "ag_id": 100,
        "campaign_id": 10,
        "account_id": 1,
    }
    defaults = {
        "criterion_type": "USER_LIST",
        "user_list_type": "LOOKALIKE",
        "criterion_status": "ENABLED",
    }
    return ids | defaults | fields


def asset_refs(*asset_ids) -> list[dict]:
    """Build a list of image or video asset references."""
    return [{"asset": f"customers/1/assets/{asset_id}"} for asset_id in asset_ids]


def video_response_body(width, height) -> str:
    """Build the video service's JSON response body for a video with the given dimensions."""
    return json.dumps(
        {
            "items": [{"player": {"embedWidth": width, "embedHeight": height}}],
            "page": {"n": 1},
        }
    )


def answer(
    body: str | None, minute: int = 0, status_code: int | None = 200, **fields
) -> dict:
    """Build a stored API response row for either service."""
    fetched_at = datetime(2024, 6, 1) + timedelta(minutes=minute)
    return {"fetched_at": fetched_at, "status_code": status_code, "body": body} | fields
