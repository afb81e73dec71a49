"""Tests for reading exports in each format, JSON Lines loading, CSV round trips and stored tables."""

import json
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from adlantern.plans.upkeep import load_landed_export
from adlantern.sources.column_checks import require_columns
from adlantern.sources.csv_files import export_digest_csv, read_digest_csv
from adlantern.sources.exports import IncompleteExportError, read_table
from adlantern.sources.files import Folder
from adlantern.sources.json_lines import campaign_load_summary, load_json_exports
from adlantern.sources.responses import parse_exchange_rates, parse_video_metadata
from adlantern.sources.scratch import materialize, create_scratch_folder
from adlantern.sources.streams import process_available_batches, stream_table
from adlantern.sources.tables import StoredTable, publish_report
from tests.builders import (
    DAY,
    answer,
    daily_row,
    day,
    append_export_file,
    make_export_df,
    make_df,
    video_response_body,
)
from tests.compare import rows_of
from tests.messy_exports import NAMES


def write_landing_file(base_dir, fetch_date, lines):
    partition_dir = base_dir / "landing" / "campaign_days" / f"fetch_date={fetch_date}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / f"{len(list(partition_dir.iterdir()))}.json").write_text(
        "".join(f"{line}\n" for line in lines)
    )
    return str(partition_dir.parent)


def as_line(row):
    return json.dumps(row, default=lambda value: value.isoformat())


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_orc_and_json_exports_match_parquet(spark, messy_dir, tmp_path, file_format):
    ads_df = read_table(spark, messy_dir, "ad_group_ads")
    ads_df.write.save(f"{tmp_path}/ad_group_ads.{file_format}", file_format)
    require_columns(spark, str(tmp_path), "ad_group_ads")
    assert rows_of(read_table(spark, str(tmp_path), "ad_group_ads")) == rows_of(ads_df)


def test_missing_export_or_nested_field_raises(spark, messy_dir, tmp_path):
    with pytest.raises(IncompleteExportError, match="no export called campaign_days"):
        read_table(spark, str(tmp_path), "campaign_days")
    campaign_days_df = read_table(spark, messy_dir, "campaign_days")
    campaign_days_df = campaign_days_df.withColumn(
        "shopping", col("shopping").dropFields("merchant_id")
    )
    campaign_days_df.write.parquet(f"{tmp_path}/campaign_days.parquet")
    with pytest.raises(IncompleteExportError, match="lacks shopping.merchant_id"):
        require_columns(spark, str(tmp_path), "campaign_days")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_required_columns_are_validated_in_every_partition(
    spark, tmp_path, file_format
):
    exports_dir = tmp_path / "with space"
    complete_df = make_export_df("campaign_days", [daily_row()]).coalesce(1)
    table_dir = exports_dir / f"campaign_days.{file_format}"
    for delivery_id in range(3):
        complete_df.write.save(f"{table_dir}/delivery={delivery_id}", file_format)
    require_columns(spark, str(exports_dir), "campaign_days")
    for delivery_id in range(3):
        complete_df.drop("cost").write.save(
            f"{table_dir}/delivery={delivery_id}", file_format, "overwrite"
        )
        with pytest.raises(
            IncompleteExportError, match=f"lacks cost in .*delivery={delivery_id}"
        ):
            require_columns(spark, str(exports_dir), "campaign_days")
        complete_df.write.save(
            f"{table_dir}/delivery={delivery_id}", file_format, "overwrite"
        )


def test_responses_with_trailing_content_are_rejected():
    # Suffixes that intentionally make the response bodies malformed.
    suffixes = [
        ',"date":"2024-02-01"',
        ',"etag":"x"',
        ",{}",
        ",{}]}",
        '],"d":[{}',
        ",",
        "}",
        "]",
        " x",
        "{}",
    ]
    malformed_responses = [
        answer('{"usd":{"eur":9}}' + suffix, minute)
        for minute, suffix in enumerate(suffixes, 1)
    ]
    rates_df = parse_exchange_rates(
        make_export_df(
            "rate_responses", [answer('{"usd":{"eur":0.5}} '), *malformed_responses]
        )
    )
    assert rows_of(rates_df, "target_currency", "rate") == [("EUR", 0.5)]
    responses = [
        answer(video_response_body(16, 9) + suffix, video_id=suffix)
        for suffix in ["", *suffixes]
    ]
    usable_df = parse_video_metadata(
        make_export_df("video_responses", responses)
    ).filter("usable")
    assert rows_of(usable_df, "video_id") == [("",)]


def test_valid_lines_load_unchanged_and_invalid_lines_are_quarantined(spark, tmp_path):
    rows = [
        daily_row(
            campaign_id=index,
            date=day(index % 2),
            campaign_name=name,
            cost=3,
            shopping={"merchant_id": 5} if index else None,
            fetched_at=datetime(2024, 3, 10, 2, 30, 0, 123_456),
        )
        for index, name in enumerate(NAMES)
    ]
    # Intentionally invalid lines.
    invalid_lines = [
        as_line(rows[0])[:-20],
        as_line(rows[0] | {"cost": "many"}),
        "{}",
        "",
    ]
    invalid_lines += [
        as_line(rows[0] | {column: None}) for column in ("account_id", "fetched_at")
    ]
    invalid_lines.append(as_line(rows[0]) + ',"cost":5')
    result = load_json_exports(
        spark,
        write_landing_file(tmp_path, DAY, [*map(as_line, rows), *invalid_lines]),
        str(tmp_path),
    )
    assert rows_of(read_table(spark, f"{tmp_path}/loaded", "campaign_days")) == rows_of(
        make_export_df("campaign_days", rows)
    )
    assert rows_of(result.quarantine, "line") == [
        (line,) for line in sorted(invalid_lines)
    ]
    assert all(
        path.endswith(f"{DAY}/0.json")
        for (path,) in rows_of(result.quarantine, "source_file")
    )
    assert StoredTable(spark, f"{tmp_path}/loaded/campaign_days").partitions() == [
        str(DAY),
        str(day(1)),
    ]
    assert rows_of(campaign_load_summary(result)) == [(DAY, 11, 7, 11, 10, 10, 33)]


def test_load_appends_only_new_files_on_rerun_or_restart(
    spark, tmp_path, stop_after_writes
):
    def load_and_count():
        quarantine_df = load_landed_export(spark, f"{tmp_path}/landing", str(tmp_path))
        return (
            read_table(spark, f"{tmp_path}/loaded", "campaign_days").count(),
            quarantine_df.count(),
        )

    write_landing_file(tmp_path, DAY, [as_line(daily_row()), "{"])
    assert load_and_count() == load_and_count() == (1, 1)
    write_landing_file(tmp_path, DAY, [as_line(daily_row()), "{"])
    with stop_after_writes(1):
        load_and_count()
    assert load_and_count() == (2, 2)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [*NAMES, '"', '""', "back\\", '\\",', "a\r\nb", "a\rb", " ", "\t", "null"]
    names += map("".join, product('",\\ \n\r#\0a', repeat=3))
    digest_df = make_df(
        "name string, cost double, date date",
        [(name, 0.1 + 0.2, DAY) for name in names] + [()],
    )
    export_digest_csv(digest_df, f"{tmp_path}/csv")
    assert rows_of(
        read_digest_csv(spark, f"{tmp_path}/csv", digest_df.schema)
    ) == rows_of(digest_df)


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    publish_report(spark.range(3), str(tmp_path))
    with pytest.raises(PySparkException, match="disk full"):
        publish_report(
            spark.range(99).selectExpr(
                "IF(id < 98, id, raise_error('disk full')) AS id"
            ),
            str(tmp_path),
        )
    assert StoredTable(spark, str(tmp_path)).read().count() == 3


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    original_df = publish_report(spark.range(3), str(tmp_path))
    updated_df = publish_report(original_df.filter("id > 0"), str(tmp_path))
    assert (original_df.count(), updated_df.count()) == (3, 2)
    [superseded_dir] = StoredTable(spark, str(tmp_path)).superseded_folders()
    assert all(superseded_dir in path for path in original_df.inputFiles())


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "date")
    table.replace(
        make_df("date date, value int", [(day(0), 1), (day(1), 1), (day(2), 1)])
    )
    files_before = table.read([day(0)]).inputFiles()
    table.replace_partitions(
        make_df("date date, value int", [(day(1), 2)]), [day(1), day(2)]
    )
    assert rows_of(table.read()) == [(day(0), 1), (day(1), 2)]
    assert table.read([day(0)]).inputFiles() == files_before
    assert rows_of(table.read([date(2000, 1, 1)])) == []
    assert [folder.rpartition("=")[2] for folder in table.superseded_folders()] == [
        str(day(1)),
        str(day(2)),
    ]


def test_writes_reject_partition_or_schema_mismatch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "date").create("date date, value int")
    with pytest.raises(ValueError, match="outside the dates"):
        table.replace_partitions(
            make_df("date date, value int", [(day(1), 2)]), [day(0)]
        )
    with pytest.raises(ValueError, match="holds"):
        table.append(make_df("date date, value string", [(day(1), "2")]))
    assert rows_of(table.read()) == []


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_micro_batch_cleans_up_only_its_own_intermediate_tables(
    spark, tmp_path, configure
):
    checkpoint_dir = tmp_path / "shared"
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(checkpoint_dir),
        }
    )
    existing_df = materialize(spark.range(3))
    dir_counts = []

    def process_batch(batch_df, _batch_id):
        materialize(batch_df)
        dir_counts.append(len(list(checkpoint_dir.iterdir())))

    for _ in range(2):
        append_export_file(tmp_path, "campaign_days", [daily_row()])
    process_available_batches(
        stream_table(spark, str(tmp_path), "campaign_days", 1),
        process_batch,
        f"{tmp_path}/progress",
    )
    assert (dir_counts, len(list(checkpoint_dir.iterdir())), existing_df.count()) == (
        [2, 2],
        1,
        3,
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)
