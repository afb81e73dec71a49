"""Tests for rate-limited service calls, using fake services that log their requests to a file."""

import time
from collections import Counter

import pytest

from adlantern.operators.service_calls import ServiceError, lookup_distinct_keys
from adlantern.plans.videos import enrich_from_video_service, lookup_video_sizes
from adlantern.sources.tables import StoredTable
from tests.builders import (
    MILLION,
    ad_row,
    daily_row,
    append_export_file,
    asset_refs,
    write_exports,
)
from tests.compare import rows_of


def make_logging_service(log_file):
    """Build a fake video size service that logs requests, returns None for `gone` and raises on `boom`."""

    def fetch_size(video_id):
        with open(log_file, "a") as log:
            log.write(f"{time.time()} {video_id}\n")
        if video_id == "boom":
            raise ConnectionError("the service is down")
        return (
            None
            if video_id == "gone"
            else {"width": 500, "height": 100 * len(video_id)}
        )

    return fetch_size


def asked(log_file):
    return sorted(line.split()[1] for line in log_file.read_text().splitlines())


def make_video_asset_rows(*video_ids):
    return [
        (asset_id, 1, "YOUTUBE_VIDEO", video_id)
        for asset_id, video_id in enumerate(video_ids, 1)
    ]


def test_video_lookups_are_deduplicated_and_cached_across_runs(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path, ad_assets=make_video_asset_rows("a", "a", "A", "", None)
    )
    log_file = tmp_path / "calls"
    sizes_df = lookup_video_sizes(
        spark, exports_dir, make_logging_service(log_file), f"{tmp_path}/out"
    )
    assert rows_of(sizes_df, "asset_id", "height") == [
        (1, 100),
        (2, 100),
        (3, 100),
        (4, None),
        (5, None),
    ]
    assert sizes_df.count() == 5
    assert asked(log_file) == ["A", "a"]

    append_export_file(tmp_path, "ad_assets", [(6, 1, "YOUTUBE_VIDEO", "new")])
    assert (
        lookup_video_sizes(
            spark, exports_dir, make_logging_service(log_file), f"{tmp_path}/out"
        ).count()
        == 6
    )
    assert asked(log_file) == ["A", "a", "new"]


def test_rate_limit_applies_across_all_tasks(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path, ad_assets=make_video_asset_rows(*map(str, range(100)))
    )
    log_file = tmp_path / "calls"
    lookup_video_sizes(
        spark, exports_dir, make_logging_service(log_file), max_per_sec=30
    )
    timestamps = sorted(
        float(line.split()[0]) for line in log_file.read_text().splitlines()
    )
    assert len(timestamps) == 100
    assert (
        min(later - earlier for earlier, later in zip(timestamps, timestamps[30:]))
        >= 0.95
    )


def test_failed_request_does_not_publish_table(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path, ad_assets=make_video_asset_rows("a", "boom", "c")
    )
    with pytest.raises(ServiceError, match="the service is down"):
        lookup_video_sizes(
            spark,
            exports_dir,
            make_logging_service(tmp_path / "calls"),
            f"{tmp_path}/out",
        )
    assert not StoredTable(spark, f"{tmp_path}/out/lookup/video_sizes").exists()


def run_numeric_key_lookup(spark, num_keys, service, table):
    """Look up `num_keys` sequential keys in batches of about 20 requests."""
    keys_df = spark.range(0, num_keys, 1, 1).selectExpr("string(id) AS video_id")
    return lookup_distinct_keys(
        keys_df, "video_id", service, "height bigint", table, 2000, slice_seconds=0.01
    )


def test_retry_after_failure_requests_only_uncached_keys(spark, tmp_path):
    log_file = tmp_path / "calls"
    outage_marker = tmp_path / "outage"
    table = StoredTable(spark, f"{tmp_path}/answers")
    fetch_size = make_logging_service(log_file)

    def fetch_size_flaky(video_id):
        size = fetch_size(video_id)
        if video_id == "17" and not outage_marker.exists():
            outage_marker.touch()
            raise TimeoutError("no answer in time")
        return size

    run_numeric_key_lookup(spark, 2, fetch_size_flaky, table)
    with pytest.raises(ServiceError, match="(?s)17.*no answer in time"):
        run_numeric_key_lookup(spark, 40, fetch_size_flaky, table)
    assert rows_of(table.read()) == [("0", 100), ("1", 100)]
    assert table.draft.read().count() == len(asked(log_file)) - 1 > 2

    sizes_df = run_numeric_key_lookup(spark, 40, fetch_size_flaky, table)
    assert (
        rows_of(sizes_df)
        == rows_of(table.read())
        == sorted((str(n), 100 * len(str(n))) for n in range(40))
    )
    assert Counter(asked(log_file)) == Counter(["17", *map(str, range(40))])


def test_interrupted_job_reprocesses_at_most_one_batch(
    spark, tmp_path, stop_after_writes
):
    log_file = tmp_path / "calls"
    table = StoredTable(spark, f"{tmp_path}/answers")
    with stop_after_writes(2):
        run_numeric_key_lookup(spark, 60, make_logging_service(log_file), table)
    assert not table.exists()
    assert (
        run_numeric_key_lookup(spark, 60, make_logging_service(log_file), table)
        .dropna()
        .count()
        == 60
    )
    assert 60 < len(asked(log_file)) < 90


def test_response_type_mismatch_raises_service_error(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(ServiceError, match="tall"):
        run_numeric_key_lookup(
            spark,
            2,
            lambda video_id: {"height": "tall" if video_id == "1" else 5},
            table,
        )
    assert not table.exists()


def test_video_enrichment_requests_only_referenced_videos_and_updates_both_reports(
    spark, tmp_path
):
    exports_dir = write_exports(
        tmp_path,
        ad_accounts=[{"account_id": 1, "ocid": "link"}],
        campaign_days=[daily_row()],
        ad_assets=make_video_asset_rows("ab", "gone", "unused"),
        ad_group_ads=[ad_row(1, video_ad={"videos": asset_refs(1, 1, 2, 9)})],
        asset_days=[
            daily_row(asset_id=n, resource_name=f"{n}~VIDEO", cost=MILLION)
            for n in (1, 2, 3, 9)
        ],
    )
    counts_df = enrich_from_video_service(
        spark, exports_dir, make_logging_service(tmp_path / "calls"), f"{tmp_path}/out"
    )
    assert asked(tmp_path / "calls") == ["ab", "gone"]
    assert rows_of(
        counts_df, "landscape_video_count", "square_video_count", "portrait_video_count"
    ) == [(2, 0, 1)]
    performance_df = StoredTable(
        spark, f"{tmp_path}/out/reports/assets_performance"
    ).read()
    assert rows_of(performance_df, "asset_id", "asset_type_inferred") == [
        (1, "HORIZONTAL VIDEO"),
        (2, "VERTICAL VIDEO"),
        (3, "VIDEO"),
        (9, "VERTICAL VIDEO"),
    ]
