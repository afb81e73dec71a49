"""Tests for parsing video API responses and enriching reports with video orientations."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from adlantern.operators import enrichment, videos
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.plans.videos import enrich_video_counts, video_orientations
from adlantern.sources.responses import parse_video_metadata
from adlantern.sources.tables import StoredTable
from tests.builders import (
    answer,
    make_export_df,
    make_df,
    video_response_body,
    write_exports,
)
from tests.compare import rows_of

ID_SCHEMA = "account_id bigint, campaign_id bigint"
VIDEO_COUNTS_SCHEMA = f"{ID_SCHEMA}, landscape_video_count bigint, square_video_count bigint, portrait_video_count bigint"
COVERAGE_SCHEMA = (
    f"{VIDEO_COUNTS_SCHEMA}, dmaa_square_mkt_imgs_count bigint, dmaa_logo_imgs_count bigint,"
    " dmaa_portrait_mkt_imgs_count bigint, has_image_plus_video string"
)
VIDEO_SIZES_SCHEMA = "found boolean, width bigint, height bigint"


def test_explode_ad_videos_returns_one_row_per_non_null_element():
    ads_df = make_df(
        f"{ID_SCHEMA}, dvra_videos array<string>",
        [(1, 2, ["a/123"]), (1, 2, ["a/123", None, "a/456"]), (1, 3, []), (1, 4, None)],
    )
    assert rows_of(videos.explode_ad_videos(ads_df)) == [
        (1, 2, "123"),
        (1, 2, "123"),
        (1, 2, "456"),
    ]


def test_lookup_returns_min_non_empty_video_id_for_exact_asset_id_match():
    asset_refs_df = make_df("asset_id string", [("1",), ("01",), ("2",), ("x",)])
    assets_df = make_df(
        "asset_id bigint, video_id string",
        [(1, "b"), (1, "a"), (1, ""), (1, None), (3, "c")],
    )
    assert rows_of(videos.lookup_first_video(asset_refs_df, assets_df)) == [
        ("01", None),
        ("1", "a"),
        ("2", None),
        ("x", None),
    ]


def test_orientations_are_counted_per_campaign():
    ratios_df = make_df(
        f"{ID_SCHEMA}, aspect_ratio double",
        [(1, 2, 1.0), (1, 2, 1.0), (1, 3, 1.5), (1, 3, 1.0), (1, 3, 0.5), (1, 4, None)],
    )
    assert rows_of(videos.video_orientation_counts(ratios_df, CAMPAIGN_KEY)) == [
        (1, 2, 0, 2, 0, 0),
        (1, 3, 1, 1, 1, 0),
        (1, 4, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    ("size", "ratio", "label"),
    [
        ((True, 500, 500), 1.0, "SQUARE VIDEO"),
        ((True, 250, 500), 0.5, "VERTICAL VIDEO"),
        ((True, 500, 250), 2.0, "HORIZONTAL VIDEO"),
        ((True, 201, 200), 1.0, "SQUARE VIDEO"),
        ((True, 5, 8), 0.63, "VERTICAL VIDEO"),
        ((True, 1_000_000, 3), 333_333.33, "HORIZONTAL VIDEO"),
        ((True, 500, 0), float("inf"), "HORIZONTAL VIDEO"),
        ((True, 0, 0), None, "VERTICAL VIDEO"),
        ((True, None, 0), None, "VERTICAL VIDEO"),
        ((False, None, None), 0.0, "VERTICAL VIDEO"),
    ],
)
def test_aspect_ratio_and_label(size, ratio, label):
    orientations_df = videos.classify_video_orientation(
        videos.compute_aspect_ratios(make_df(VIDEO_SIZES_SCHEMA, [size]))
    )
    assert rows_of(orientations_df, "aspect_ratio", "orientation") == [(ratio, label)]


def test_aspect_ratios_match_decimal_half_up_rounding_for_small_dimensions(spark):
    sizes_df = spark.range(400 * 400).selectExpr(
        "true AS found", "id % 400 AS width", "id DIV 400 + 1 AS height"
    )
    for width, height, ratio in rows_of(
        videos.compute_aspect_ratios(sizes_df).drop("found")
    ):
        assert ratio == float(
            Decimal(width / height).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_apply_video_counts_replaces_placeholders_and_recomputes_coverage_flag():
    report_df = make_df(
        COVERAGE_SCHEMA,
        [
            (1, 2, 0, 0, 9, 1, 0, 0, "NO"),
            (3, 4, 0, 0, 9, 1, 0, 0, "YES"),
            (5, 6, 0, 0, 0),
        ],
    )
    counts_df = make_df(
        VIDEO_COUNTS_SCHEMA, [(1, 2, 44, 55, 66), (5, 6, 3, 0, 4), (7, 8, 1, 1, 1)]
    )
    enriched_df = enrichment.apply_video_counts(report_df, counts_df)
    assert rows_of(enriched_df) == [
        (1, 2, 44, 55, 66, 1, 0, 0, "YES"),
        (3, 4, 0, 0, 0, 1, 0, 0, "NO"),
        (5, 6, 3, 0, 4, None, None, None, "NO"),
    ]
    assert rows_of(enrichment.apply_video_counts(enriched_df, counts_df)) == rows_of(
        enriched_df
    )


def test_matched_assets_are_relabelled_regardless_of_existing_label():
    report_df = make_df(
        "asset_id bigint, asset_type_inferred string",
        [(1, "LOGO"), (2, "VIDEO"), (3, ""), (4, "VIDEO")],
    )
    ratios_df = make_df(
        "asset_id string, aspect_ratio double",
        [("1", 1.0), ("1", 1.0), ("2", 0.5), ("3", None)],
    )
    relabelled_df = enrichment.relabel_video_assets(report_df, ratios_df)
    assert rows_of(relabelled_df) == [
        (1, "SQUARE VIDEO"),
        (2, "VERTICAL VIDEO"),
        (3, "VERTICAL VIDEO"),
        (4, "VIDEO"),
    ]
    assert rows_of(
        enrichment.relabel_video_assets(relabelled_df, ratios_df)
    ) == rows_of(relabelled_df)


def test_usable_response_requires_single_valid_json_object_with_items_array():
    valid_body = video_response_body(500, "281")
    # Intentionally invalid bodies: every possible truncation, plus other edge cases.
    invalid_bodies = [valid_body[:length] for length in range(len(valid_body))]
    invalid_bodies += [
        valid_body + "x",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        '{"items": {}}',
        "null",
        None,
    ]
    responses = [answer(body) for body in (valid_body, *invalid_bodies)] + [
        answer(valid_body, status_code=None)
    ]
    metadata_df = parse_video_metadata(make_export_df("video_responses", responses))
    assert rows_of(metadata_df.filter("usable"), "body", "width", "height") == [
        (valid_body, 500, 281)
    ]
    assert metadata_df.filter(~col("usable")).count() == len(responses) - 1


def test_video_dimensions_must_contain_only_digits():
    sizes = ["007", 7, 7.0, -7, "7px", "7\n", "", True, [7], "9" * 20]
    responses = [
        answer(video_response_body(size, 1), minute)
        for minute, size in enumerate(sizes)
    ]
    metadata_df = parse_video_metadata(make_export_df("video_responses", responses))
    assert [width for _, width in rows_of(metadata_df, "fetched_at", "width")] == [
        7,
        7,
    ] + [None] * 8


def test_failed_responses_are_quarantined_and_latest_valid_response_is_used(
    spark, tmp_path
):
    responses = [
        answer(video_response_body(1, 2), 0),
        answer(video_response_body(2, 1), 1),
        answer("<html>", 2, 503),
    ]
    exports_dir = write_exports(
        tmp_path,
        video_responses=[response | {"video_id": "v"} for response in responses],
    )
    assert rows_of(
        video_orientations(spark, exports_dir, f"{tmp_path}/out"), "aspect_ratio"
    ) == [(2.0,)]
    quarantine_df = StoredTable(
        spark, f"{tmp_path}/out/quarantine/video_responses"
    ).read()
    assert rows_of(quarantine_df, "status_code", "body") == [(503, "<html>")]


def test_enriching_published_report_is_idempotent(spark, messy_dir, tmp_path):
    first_run_rows = rows_of(enrich_video_counts(spark, messy_dir, str(tmp_path)))
    assert (
        rows_of(enrich_video_counts(spark, messy_dir, str(tmp_path))) == first_run_rows
    )
