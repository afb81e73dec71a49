"""Tests for stored table maintenance: refreshes, upserts and rolling windows."""

import json
from datetime import date

import pytest

from adlantern.operators.rolling_window import (
    advance_window,
    initialize_window,
    get_window_snapshot,
)
from adlantern.operators.versions import upsert
from adlantern.plain_sql import plain_sql
from adlantern.plans.catalog import Catalog
from adlantern.plans.upkeep import asset_days_upsert
from adlantern.sources.exports import read_table
from adlantern.sources.rates import refresh_exchange_rates
from adlantern.sources.responses import parse_exchange_rates
from adlantern.sources.tables import StoredTable
from tests.builders import (
    DAY,
    answer,
    daily_row,
    day,
    append_export_file,
    make_export_df,
    make_df,
    default_fetch_time,
    write_exports,
)
from tests.compare import assert_matches_sql, rows_of


def make_rate_response(minute, rate_date="2024-06-01", base="usd", **rates):
    return answer(json.dumps({"date": rate_date, base: rates}), minute)


def test_rate_parsing_drops_long_codes_and_nulls_invalid_rates_and_dates():
    responses_df = make_export_df(
        "rate_responses",
        [make_rate_response(0, "2024-6-1", eur=0.5, op=0, usdt=1, gbp="2", z=True)],
    )
    assert rows_of(parse_exchange_rates(responses_df)) == [
        ("USD", "EUR", 0.5, None),
        ("USD", "GBP", None, None),
        ("USD", "OP", 0.0, None),
        ("USD", "Z", None, None),
    ]


def test_rate_parsing_supports_custom_base_currency():
    responses_df = make_export_df(
        "rate_responses",
        [make_rate_response(0, base="eur", usd=2), make_rate_response(1, eur=0.5)],
    )
    assert rows_of(parse_exchange_rates(responses_df, "eur")) == [
        ("EUR", "USD", 2.0, date(2024, 6, 1))
    ]


def test_refresh_drops_removed_currencies_but_never_empties_table(spark, tmp_path):
    def refresh(*responses):
        rates_df = refresh_exchange_rates(
            make_export_df("rate_responses", responses),
            StoredTable(spark, str(tmp_path)),
        )
        return rows_of(rates_df, "target_currency", "rate")

    error_response = answer("<html>", 9, 503)
    assert refresh(error_response) == []
    assert refresh(make_rate_response(0, eur=0.5, dem=2)) == [
        ("DEM", 2.0),
        ("EUR", 0.5),
    ]
    assert refresh(
        make_rate_response(0, eur=0.5, dem=2),
        make_rate_response(1, eur=0.25),
        error_response,
    ) == [("EUR", 0.25)]
    assert refresh(error_response) == [("EUR", 0.25)]
    assert refresh(make_rate_response(0, eur=0.5, dem=2)) == [("EUR", 0.25)]
    assert refresh(make_rate_response(2, eur=4)) == [("EUR", 4.0)]


def test_daily_run_with_stale_responses_keeps_newer_rates(spark, tmp_path):
    for minute, rate in ((5, 0.25), (4, 0.5), (3, 8)):
        append_export_file(
            tmp_path / str(minute),
            "rate_responses",
            [make_rate_response(minute, eur=rate)],
        )
        catalog = Catalog(spark, f"{tmp_path}/{minute}", f"{tmp_path}/out")
        assert rows_of(catalog.publish("exchange_rates"), "rate") == [(0.25,)]
        assert rows_of(catalog.rates, "rate") == [(0.25,)]


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_upsert_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [
            ("a", DAY, 1, default_fetch_time(DAY)),
            ("b", day(1), 1, default_fetch_time(DAY)),
        ],
        [
            ("a", DAY, None, default_fetch_time(DAY, 2)),
            ("c", DAY, 3, default_fetch_time(DAY, 2)),
        ],
    ]
    table = StoredTable(spark, str(tmp_path), "date")
    for index in order:
        upsert(
            table,
            make_df(
                "id string, date date, cost int, fetched_at timestamp_ntz",
                batches[index],
            ),
            ["id", "date"],
        )
    assert rows_of(table.read(), "id", "cost") == [("a", None), ("b", 1), ("c", 3)]


def test_interrupted_upsert_leaves_table_readable_and_completes_on_restart(
    spark, tmp_path, stop_after_writes
):
    versions = [
        daily_row(resource_name="a", cost=lag, fetched_at=default_fetch_time(DAY, lag))
        for lag in (1, 30, 60)
    ]
    exports_dir = write_exports(tmp_path, asset_days=versions)
    output_dir = f"{tmp_path}/out"
    with stop_after_writes(1):
        asset_days_upsert(spark, exports_dir, output_dir)
    assert rows_of(
        StoredTable(spark, f"{output_dir}/current/asset_days").read(), "cost"
    ) == [(1,)]
    assert_matches_sql(
        asset_days_upsert(spark, exports_dir, output_dir),
        exports_dir,
        plain_sql("asset_days_upsert"),
    )


def test_incremental_upsert_writes_only_changed_months(spark, tmp_path):
    rows = [
        daily_row(resource_name="a", date=day(offset), cost=1) for offset in (-30, 0)
    ]
    exports_dir = write_exports(tmp_path, asset_days=rows)
    output_dir = tmp_path / "out"
    asset_days_upsert(spark, exports_dir, str(output_dir))
    paths_before = set(output_dir.rglob("*"))
    asset_days_upsert(spark, exports_dir, str(output_dir))
    assert set(output_dir.rglob("*")) == paths_before

    append_export_file(
        tmp_path,
        "asset_days",
        [daily_row(resource_name="a", cost=2, fetched_at=default_fetch_time(DAY, 3))],
    )
    assert rows_of(
        asset_days_upsert(spark, exports_dir, str(output_dir)), "date", "cost"
    ) == [(day(-30), 1), (DAY, 2)]
    assert {
        path.parent.name for path in set(output_dir.rglob("*.parquet")) - paths_before
    } == {f"date={DAY}"}


def test_advance_window_matches_full_rebuild(spark, messy_dir, tmp_path):
    source_df = read_table(spark, messy_dir, "campaign_days")
    table = StoredTable(spark, str(tmp_path), "date")
    initialize_window(table, source_df, date(2024, 6, 25))
    for run_date in (date(2024, 6, 26), date(2024, 7, 1)):
        changes_df = advance_window(table, source_df, run_date)
        assert set(rows_of(changes_df, "change_kind")) == {
            ("INSERT",),
            ("UPDATE",),
            ("DELETE",),
        }
        assert rows_of(table.read()) == rows_of(
            get_window_snapshot(source_df, run_date)
        )

    files_before = sorted(table.read().inputFiles())
    assert advance_window(table, source_df, date(2024, 7, 1)).isEmpty()
    assert sorted(table.read().inputFiles()) == files_before
    with pytest.raises(ValueError, match="can't go back"):
        advance_window(table, source_df, date(2024, 6, 30))
