"""Test that each manager account receives only the rows for itself and its descendant accounts."""

import pytest

from adlantern.plans.catalog import LOCATIONS
from adlantern.plans.delivery import (
    DELIVERED_REPORTS,
    DELIVERIES_PATH,
    read_delivery,
    write_deliveries,
)
from adlantern.sources.tables import StoredTable
from tests.builders import make_export_df, make_df
from tests.compare import sort_rows, rows_of

REPORT_SCHEMA = "account_id bigint, ocid string, report string"
REPORT_ROWS = {
    "own": (1, None, "a manager's own"),
    "deep": (4, "x", "below an account that is no manager"),
    "cycle": (6, None, "in a cycle"),
    "traced": (None, "only", "known by its link alone"),
    "ambiguous": (None, "shared", "nobody's"),
    "anonymous": (None, None, "nobody's"),
    "unknown": (99, "only", "of an account that isn't listed"),
}


def make_account_hierarchy(manager_of_4):
    accounts = [
        (1, True, None, None),
        (2, True, 1, "shared"),
        (3, False, 2, "shared"),
        (4, False, manager_of_4, "only"),
        (5, True, 6, "five"),
        (6, True, 5, "six"),
    ]
    columns = ("account_id", "is_manager", "manager_id", "ocid")
    return make_export_df(
        "ad_accounts", [dict(zip(columns, account)) for account in accounts]
    ).coalesce(1)


def test_deliveries_follow_hierarchy_and_update_atomically(
    spark, tmp_path, stop_after_writes
):
    out_dir = str(tmp_path)
    paths = {name: f"{out_dir}/{LOCATIONS[name]}" for name in DELIVERED_REPORTS}
    tables = {
        name: StoredTable(spark, path).create(REPORT_SCHEMA)
        for name, path in paths.items()
    }
    tables["campaign_data"].replace(
        make_df(REPORT_SCHEMA, [*REPORT_ROWS.values(), REPORT_ROWS["deep"]]).coalesce(1)
    )
    tables["assets_performance"].replace(make_df(REPORT_SCHEMA, [REPORT_ROWS["deep"]]))
    tables["assets_performance"].draft.replace(
        make_df(REPORT_SCHEMA, [(4, "x", "unpatched")])
    )

    def assert_delivered(manager_id, *keys, report="campaign_data"):
        assert rows_of(read_delivery(spark, out_dir, manager_id)[report]) == sort_rows(
            map(REPORT_ROWS.get, keys)
        )

    write_deliveries(
        make_account_hierarchy(manager_of_4=3), out_dir, managers_per_shelf=1
    )
    with stop_after_writes(0):
        write_deliveries(make_account_hierarchy(manager_of_4=5), out_dir)
    assert_delivered(1, "own", "deep", "deep", "traced")
    assert_delivered(2, "deep", "deep", "traced")
    assert_delivered(2, "deep", report="assets_performance")
    assert_delivered(2, report="audience_performance")
    assert_delivered(3)
    assert_delivered(5, "cycle")
    assert_delivered(6, "cycle")
    snapshot = read_delivery(spark, out_dir, 2)
    assert all(
        report_df.dtypes == make_df(REPORT_SCHEMA, []).dtypes
        for report_df in snapshot.values()
    )
    assert (
        len(
            {file.rpartition("/")[0] for file in snapshot["campaign_data"].inputFiles()}
        )
        == 1
    )

    write_deliveries(make_account_hierarchy(manager_of_4=5), out_dir)
    assert_delivered(2)
    assert_delivered(6, "cycle", "deep", "deep", "traced")
    assert snapshot["campaign_data"].count() == 3


def test_row_delivered_to_multiple_managers_is_stored_once(spark, tmp_path):
    out_dir = str(tmp_path)
    parents = {9: None, -3: 9, 1: -3, 12: -3, 5: 12}
    accounts = [
        {"account_id": child, "is_manager": True, "manager_id": parent}
        for child, parent in parents.items()
    ]
    paths = {name: f"{out_dir}/{LOCATIONS[name]}" for name in DELIVERED_REPORTS}
    tables = {
        name: StoredTable(spark, path).create(REPORT_SCHEMA)
        for name, path in paths.items()
    }
    tables["campaign_data"].replace(
        make_df(REPORT_SCHEMA, [(child, None, "row") for child in parents]).coalesce(1)
    )

    write_deliveries(make_export_df("ad_accounts", accounts).coalesce(1), out_dir)
    assert (
        StoredTable(spark, f"{out_dir}/{DELIVERIES_PATH}")
        .read()
        .filter("report = 'campaign_data'")
        .count()
        == 5
    )
    for manager_id, expected_ids in {
        9: [-3, 1, 5, 9, 12],
        -3: [-3, 1, 5, 12],
        1: [1],
        12: [5, 12],
    }.items():
        delivered_rows = read_delivery(spark, out_dir, manager_id)[
            "campaign_data"
        ].collect()
        assert sorted(row.account_id for row in delivered_rows) == expected_ids


def test_read_delivery_raises_before_first_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, str(tmp_path), 1)
