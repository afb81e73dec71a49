"""Tests for read consistency during table writes: drafts, views and persistent catalog names."""

import shutil
from datetime import datetime
from itertools import count
from uuid import uuid4

import pytest

from adlantern.operators.profiles import profile_columns
from adlantern.period import Period
from adlantern.plans import reports
from adlantern.plans.catalog import LOCATIONS
from adlantern.plans.daily import daily_refresh_run
from adlantern.plans.dashboard import register_views
from adlantern.plans.datasets import dataset_names, register_dataset
from adlantern.sources.files import Folder
from adlantern.sources.lasting_names import PersistentCatalogName, NameConflictError
from adlantern.sources.tables import (
    StoredTable,
    commit_atomically,
    publish_report,
    get_consistent_snapshot,
)
from tests.builders import (
    MILLION,
    ad_row,
    answer,
    daily_row,
    day,
    append_export_file,
    make_df,
    asset_refs,
    video_response_body,
    write_exports,
)
from tests.compare import rows_of


@pytest.fixture
def dataset():
    return f"test_{uuid4().hex}"


def make_values_df(*values):
    return make_df("value bigint", [(value,) for value in values]).coalesce(1)


def values(df):
    return [value for (value,) in rows_of(df)]


def test_draft_is_invisible_to_readers_until_committed(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert values(publish_report(make_values_df(1), table.path, provisional=True)) == [
        1
    ]
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(make_values_df(2), state="whole")
    table.draft.append(make_values_df(3))
    table.draft.append(make_values_df(4), state="longer")
    pre_commit_snapshot = table.snapshot()
    assert (values(table.read()), table.notes()) == ([2], {"state": "whole"})
    for _ in range(2):
        table.confirm()
        assert (values(table.read()), table.notes()) == ([2, 3, 4], {"state": "longer"})
    assert values(pre_commit_snapshot.read()) == [2]
    assert len(list(tmp_path.glob("versions/0*.json"))) == 5


def test_committed_write_discards_draft_and_retention_keeps_active_versions(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_values_df(1))
    table.draft.replace(make_values_df(2))
    assert table.superseded_folders() == []
    table.append(make_values_df(3))
    assert values(table.read()) == values(table.draft.read()) == [1, 3]
    assert values(spark.read.parquet(*table.superseded_folders())) == [2]


def test_write_from_stale_snapshot_conflicts_with_newer_draft(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).create("value bigint")
    stale_snapshot = table.snapshot()
    table.draft.clear()
    with pytest.raises(FileExistsError):
        stale_snapshot.clear()


@pytest.fixture
def drafted(spark, tmp_path):
    """Return two tables, each with committed value 1 and draft value 2, and their releases folder."""
    tables = [
        StoredTable(spark, f"file://{tmp_path}/out/reports/{name}")
        for name in ("one", "other")
    ]
    for table in tables:
        table.replace(make_values_df(1))
        table.draft.replace(make_values_df(2))
    return tables, Folder(spark, f"file://{tmp_path}/out/releases")


def read_table_values(tables):
    return [value for table in tables for value in values(table.read())]


@pytest.mark.parametrize("allowed", range(5))
def test_commit_is_atomic_when_any_file_write_fails(drafted, monkeypatch, allowed):
    (tables, releases), original_create, attempts = drafted, Folder.create_text, count()

    def create_or_fail(*args):
        if next(attempts) >= allowed:
            raise RuntimeError("stopped by the test")
        original_create(*args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", create_or_fail)
        commit_atomically(tables, releases)
    is_committed = allowed > len(tables)
    assert read_table_values(tables) == [1 + is_committed] * 2
    assert [len(table.superseded_folders()) for table in tables] == [is_committed] * 2
    for _ in range(2):
        commit_atomically(tables, releases)
    assert (read_table_values(tables), len(releases.names())) == ([2, 2], 1)


def test_commit_stays_visible_after_new_draft_and_directory_copy(
    spark, tmp_path, drafted, monkeypatch
):
    tables, releases = drafted
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "confirm", lambda _: 1 / 0)
        commit_atomically(tables, releases)
    tables[0].draft.replace(make_values_df(3))
    assert read_table_values(tables) == [2, 2]
    assert values(spark.read.parquet(*tables[0].superseded_folders())) == [1]

    copy_dir = shutil.copytree(tmp_path / "out", tmp_path / "copy")
    commit_atomically(tables, releases)
    assert read_table_values(
        [*tables, StoredTable(spark, f"{copy_dir}/reports/one")]
    ) == [3, 2, 2]


def test_snapshot_is_consistent_during_concurrent_commit(drafted, monkeypatch):
    (tables, releases), original_snapshot = drafted, StoredTable.snapshot

    def snapshot_then_commit(table):
        snapshot = original_snapshot(table)
        commit_atomically(tables, releases)
        return snapshot

    monkeypatch.setattr(StoredTable, "snapshot", snapshot_then_commit)
    assert read_table_values(get_consistent_snapshot(tables)) == [2, 2]


def test_compaction_preserves_rows_and_metadata(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for value in (1, 2):
        table.append(make_values_df(value), last=value)
        table.compact(max_writes=1)
    assert (values(table.read()), table.notes(), len(table.superseded_folders())) == (
        [1, 2],
        {"last": 2},
        2,
    )


def test_catalog_view_exposes_committed_versions_to_other_sessions(
    spark, tmp_path, dataset
):
    schema = "at timestamp_ntz, texts array<struct<text: string>>"
    first_df, second_df = (
        make_df(schema, [(datetime(2024, 7, n), [{"text": "a"}])]) for n in (1, 2)
    )
    table = StoredTable(spark.newSession(), f"{tmp_path}/it's `odd`")
    reader_session = spark.newSession()
    table.create(schema).give_name(f"{dataset}.log")

    def read_view():
        return reader_session.sql(f"SELECT * FROM {dataset}.log")

    assert (rows_of(read_view()), read_view().dtypes) == ([], first_df.dtypes)
    writer = StoredTable(spark, table.path)
    writer.append(first_df)
    writer.append(second_df)
    writer.draft.replace(second_df)
    assert (rows_of(read_view()), read_view().dtypes) == (
        rows_of(first_df) + rows_of(second_df),
        first_df.dtypes,
    )
    writer.confirm()
    assert rows_of(read_view()) == rows_of(second_df)
    assert not reader_session.catalog.getTable(f"{dataset}.log").isTemporary


def test_confirm_refreshes_stale_view_after_failed_update(
    spark, tmp_path, dataset, monkeypatch
):
    table = StoredTable(spark, str(tmp_path)).create("value bigint")
    table.give_name(f"{dataset}.t")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PersistentCatalogName, "show", lambda *_: 1 / 0)
        table.replace(make_values_df(1))
    assert values(spark.table(f"{dataset}.t")) == []
    table.confirm()
    assert values(spark.table(f"{dataset}.t")) == [1]


def test_table_does_not_update_views_it_no_longer_owns(spark, tmp_path, dataset):
    old_table, new_table = (
        StoredTable(spark, f"{tmp_path}/{name}").create("value bigint")
        for name in ("old", "new")
    )
    for table, name in (
        (old_table, "moved"),
        (new_table, "moved"),
        (old_table, "foreign"),
        (old_table, "dropped"),
    ):
        table.give_name(f"{dataset}.{name}")
    spark.sql(f"CREATE OR REPLACE VIEW {dataset}.foreign AS SELECT 7 AS value")
    spark.sql(f"DROP VIEW {dataset}.dropped")
    old_table.replace(make_values_df(1))
    assert [
        values(spark.table(f"{dataset}.{name}")) for name in ("moved", "foreign")
    ] == [[], [7]]
    assert not spark.catalog.tableExists(f"{dataset}.dropped")


def test_register_dataset_aborts_on_conflicting_or_invalid_name(
    spark, tmp_path, dataset
):
    StoredTable(spark, f"{tmp_path}/{LOCATIONS['ads']}").create("value bigint")
    spark.sql(f"CREATE SCHEMA {dataset}_bq")
    spark.sql(f"CREATE TABLE {dataset}_bq.insights (value int) USING parquet")
    with pytest.raises(NameConflictError, match="insights"):
        register_dataset(spark, str(tmp_path), dataset)
    assert not spark.catalog.databaseExists(dataset)
    with pytest.raises(ValueError, match="letters, digits"):
        register_dataset(spark, str(tmp_path), "a`; DROP SCHEMA b")


def test_readers_see_last_successful_run_when_refresh_fails_before_enrichment(
    spark, tmp_path, dataset, stop_after_writes
):
    def make_daily_exports(offset):
        row = daily_row(
            date=day(offset), asset_id=1, resource_name="1~VIDEO", cost=MILLION
        )
        return {"campaign_days": [row], "asset_days": [row]}

    exports_dir = write_exports(
        tmp_path,
        ad_accounts=[{"account_id": 1, "ocid": "link"}],
        ad_assets=[(1, 1, "YOUTUBE_VIDEO", "wide")],
        ad_group_ads=[ad_row(1, video_ad={"videos": asset_refs(1)})],
        video_responses=[answer(video_response_body(16, 9), video_id="wide")],
        **make_daily_exports(0),
    )
    output_dir = f"{tmp_path}/out"
    reader_session = spark.newSession()
    first_period = Period.for_run(day(1))
    second_period = Period.for_run(day(2))

    def assert_visible_days(days):
        register_views(reader_session, output_dir)
        for schema in ("", f"{dataset}_bq."):
            result_df = reader_session.sql(f"""
                SELECT landscape_video_count, portrait_video_count,
                    (SELECT count(*) FROM {schema}campaign_data),
                    (SELECT collect_list(asset_type_inferred) FROM {schema}assets_performance)
                FROM {schema}campaigns_assets_count
            """)
            assert rows_of(result_df) == [(days, 0, days, ["HORIZONTAL VIDEO"] * days)]

    daily_refresh_run(spark, exports_dir, output_dir, first_period)
    assert {
        *register_dataset(spark, output_dir, dataset),
        f"{dataset}_bq.insights",
    } == set(dataset_names(dataset))

    append_export_file(
        tmp_path, "ad_group_ads", [ad_row(2, video_ad={"videos": asset_refs(1)})]
    )
    for export, rows in make_daily_exports(1).items():
        append_export_file(tmp_path, export, rows)
    with stop_after_writes(len(LOCATIONS)):
        daily_refresh_run(spark, exports_dir, output_dir, second_period)
    assert_visible_days(days=1)

    daily_refresh_run(spark, exports_dir, output_dir, second_period)
    unenriched_df = reports.campaigns_assets_count(
        spark, exports_dir, output_dir, second_period
    )
    assert rows_of(unenriched_df, "landscape_video_count", "portrait_video_count") == [
        (0, 1)
    ]
    assert_visible_days(days=2)
    assert reader_session.table(f"{dataset}.ads").count() == 2


def test_profile_columns_handles_empty_tables_and_bigint_overflow():
    schema = "id bigint, rate double, texts array<string>"
    assert rows_of(
        profile_columns(
            make_df(schema, [(2**62, None, [None])] * 3 + [(None, None, None)])
        )
    ) == [
        ("id", "bigint", 4, 1, 3.0 * 2**62),
        ("rate", "double", 4, 4, None),
        ("texts", "array<string>", 4, 1, None),
    ]
    assert rows_of(profile_columns(make_df("id bigint", []))) == [
        ("id", "bigint", 0, 0, None)
    ]
