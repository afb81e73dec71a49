"""Tests that streaming results match batch SQL regardless of batching, arrival order or restarts."""

from datetime import datetime, timedelta

import pytest

from adlantern.jobs import all_jobs
from adlantern.plain_sql import plain_sql
from adlantern.streaming.edits import (
    get_affected_time_ranges,
    stream_budget_edit_outcomes,
    stream_edit_sessions,
)
from adlantern.streaming.results import stream_campaign_state, stream_overspend_alerts
from adlantern.streaming.videos import stream_video_count_updates
from tests.builders import (
    DAY,
    ad_row,
    answer,
    daily_row,
    day,
    append_export_file,
    make_df,
    default_fetch_time,
    asset_refs,
    video_response_body,
    write_exports,
)
from tests.compare import assert_matches_sql, rows_of
from tests.messy_exports import generate_messy_tables

STREAMED_EXPORTS = {
    "stream_daily_change_counts": ["change_events"],
    "stream_edit_sessions": ["change_events"],
    "stream_budget_edit_outcomes": ["change_events", "campaign_days"],
    "stream_campaign_state": ["campaign_days"],
    "stream_audience_totals": ["audience_days"],
    "stream_overspend_alerts": ["campaign_days"],
    "stream_video_count_updates": ["video_responses"],
}


@pytest.mark.parametrize("name", STREAMED_EXPORTS)
def test_stream_matches_batch_sql_after_overlapping_batches_and_restart(
    spark, tmp_path, stop_after_writes, name
):
    tables = generate_messy_tables(seed=2)
    job = all_jobs()[name]
    output_dir = f"{tmp_path}/out"
    streamed_tables = {
        export_name: tables.pop(export_name) for export_name in STREAMED_EXPORTS[name]
    }
    for export_name, rows in tables.items():
        append_export_file(tmp_path, export_name, rows)

    def append_batch(index):
        for export_name, rows in streamed_tables.items():
            append_export_file(
                tmp_path,
                export_name,
                rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3 + 5],
            )

    append_batch(0)
    append_batch(1)
    with stop_after_writes(2 if name == "stream_video_count_updates" else 1):
        job(spark, str(tmp_path), output_dir, files_per_batch=1)
    append_batch(2)
    assert_matches_sql(
        job(spark, str(tmp_path), output_dir, files_per_batch=1),
        str(tmp_path),
        plain_sql(name),
    )


def edit(changed_at, **fields):
    change_id = int((changed_at - datetime(2024, 1, 1)).total_seconds())
    return {
        "change_id": change_id,
        "account_id": 1,
        "campaign_id": 10,
        "changed_at": changed_at,
    } | fields


def test_late_edit_merges_multi_week_session_with_next_session(spark, tmp_path):
    edit_times = [
        datetime(2024, 5, 1) + timedelta(minutes=20 * step)
        for step in range(72 * 33 + 2)
    ]
    late_edit_time = edit_times.pop(-2)
    assert late_edit_time == datetime(2024, 6, 3), "the late edit must open a new week"
    other_account_edit = edit(datetime(2024, 5, 2, 0, 1), account_id=2)
    exports_dir = write_exports(
        tmp_path, change_events=[*map(edit, edit_times), other_account_edit]
    )
    output_dir = f"{tmp_path}/out"
    assert stream_edit_sessions(spark, exports_dir, output_dir).count() == 3
    append_export_file(tmp_path, "change_events", [edit(late_edit_time)])
    assert rows_of(
        stream_edit_sessions(spark, exports_dir, output_dir),
        "session_start",
        "session_end",
        "edits",
    ) == [
        (edit_times[0], edit_times[-1], len(edit_times) + 1),
        (other_account_edit["changed_at"], other_account_edit["changed_at"], 1),
    ]


def test_restated_metrics_update_edit_outcome_across_week_boundary(spark, tmp_path):
    sunday_edit = edit(
        datetime(2024, 6, 9, 23),
        change_operation="UPDATE",
        resource_type="CAMPAIGN_BUDGET",
    )
    daily_rows = [daily_row(cost=1), daily_row(date=day(3), cost=1)]
    exports_dir = write_exports(
        tmp_path, change_events=[sunday_edit], campaign_days=daily_rows
    )
    output_dir = f"{tmp_path}/out"
    assert rows_of(
        stream_budget_edit_outcomes(spark, exports_dir, output_dir),
        "days_after",
        "cost",
    ) == [(1, 1)]
    append_export_file(
        tmp_path,
        "campaign_days",
        [daily_row(cost=2, fetched_at=default_fetch_time(DAY, 5))],
    )
    assert rows_of(
        stream_budget_edit_outcomes(spark, exports_dir, output_dir),
        "days_after",
        "cost",
    ) == [(1, 2)]


def test_overspend_alert_is_never_updated_or_retracted(spark, tmp_path):
    for lag, (cost, expected_alerts) in enumerate(
        [(20, []), (21, [(21,)]), (50, [(21,)]), (5, [(21,)])]
    ):
        append_export_file(
            tmp_path,
            "campaign_days",
            [
                daily_row(
                    budget_amount=10, cost=cost, fetched_at=default_fetch_time(DAY, lag)
                )
            ],
        )
        assert (
            rows_of(
                stream_overspend_alerts(spark, str(tmp_path), f"{tmp_path}/out"), "cost"
            )
            == expected_alerts
        )


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_alert_uses_earliest_fetch_when_files_arrive_out_of_order(
    spark, tmp_path, files_per_batch
):
    for lag, cost in ((2, 50), (1, 21)):
        version = daily_row(
            budget_amount=10, cost=cost, fetched_at=default_fetch_time(DAY, lag)
        )
        append_export_file(tmp_path, "campaign_days", [version])
    alerts_df = stream_overspend_alerts(
        spark, str(tmp_path), files_per_batch=files_per_batch
    )
    assert rows_of(alerts_df, "cost") == [(21,)]


def test_affected_time_ranges_include_only_same_editor_sessions_within_gap():
    def timestamp_at(minute):
        return datetime(2024, 6, 1) + timedelta(minutes=minute)

    editor_schema = "account_id bigint, client_type string"
    session_rows = [(1, None, 0, 70), (1, None, 129, 200), (1, None, 300, 310)]
    session_rows += [(1, "WEB", 0, 500), (2, None, 0, 500)]
    sessions_df = make_df(
        f"{editor_schema}, session_start timestamp_ntz, session_end timestamp_ntz",
        [
            (account_id, client_type, timestamp_at(start), timestamp_at(end))
            for account_id, client_type, start, end in session_rows
        ],
    )
    ranges_df = get_affected_time_ranges(
        make_df(
            f"{editor_schema}, changed_at timestamp_ntz", [(1, None, timestamp_at(100))]
        ),
        sessions_df,
    )
    assert rows_of(ranges_df, "editor.*", "since", "until") == [
        (1, None, timestamp_at(100), timestamp_at(200))
    ]


def test_single_campaign_update_rewrites_one_state_file(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path, campaign_days=[daily_row(campaign_id=n) for n in range(12)]
    )
    files_before = set(
        stream_campaign_state(spark, exports_dir, f"{tmp_path}/out").inputFiles()
    )
    append_export_file(tmp_path, "campaign_days", [daily_row(date=day(1))])
    state_df = stream_campaign_state(spark, exports_dir, f"{tmp_path}/out")
    assert rows_of(state_df, "campaign_id", "date") == [
        (n, day(n == 10)) for n in range(12)
    ]
    assert len(files_before) > 5 and len(files_before - set(state_df.inputFiles())) == 1


def test_single_video_response_rewrites_one_bucket_per_affected_table(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path,
        campaign_days=[daily_row()],
        ad_group_ads=[
            ad_row(n, campaign_id=n, video_ad={"videos": asset_refs(n)})
            for n in range(12)
        ],
        ad_assets=[(n, 1, "YOUTUBE_VIDEO", f"v{n}") for n in range(12)],
        video_responses=[
            answer(video_response_body(16, 9), video_id=f"v{n}") for n in range(12)
        ],
    )
    output_dir = tmp_path / "out"
    stream_video_count_updates(spark, exports_dir, str(output_dir))
    for minute, expected_tables in ((1, ["ratios", "result"]), (2, ["ratios"])):
        files_before = set(output_dir.rglob("*.parquet"))
        append_export_file(
            tmp_path,
            "video_responses",
            [answer(video_response_body(9, 9), minute, video_id="v3")],
        )
        counts_df = stream_video_count_updates(spark, exports_dir, str(output_dir))
        assert rows_of(counts_df, "campaign_id", "square_video_count") == [
            (n, n == 3) for n in range(12)
        ]
        assert (
            sorted(
                path.parents[3].name
                for path in set(output_dir.rglob("*.parquet")) - files_before
            )
            == expected_tables
        )
