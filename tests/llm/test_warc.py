"""Test WARC reading and writing against a sequential reference parser. All test data is synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone
from hashlib import sha1

import pytest
from pyspark.sql.functions import lit, substring_index

from adlantern.llm.jobs import warc_round_trip_report
from adlantern.llm.record_chains import find_reachable_nodes
from adlantern.llm.warc_reader import (
    BrokenArchiveError,
    header_field,
    read_warc,
    resolve_revisits,
)
from adlantern.llm.warc_writer import REVISIT_PROFILE, write_warc
from tests.llm.samples import in_any_order, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
NOON_UTC = datetime(2024, 7, 1, 14, tzinfo=timezone(timedelta(hours=2)))


def record(block, version="1.1", claimed=None):
    length = len(block) if claimed is None else claimed
    header = (
        f"WARC/{version}\r\nWARC-Type: resource\r\ncontent-length: {length}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def parse_records_sequentially(data):
    offset = 0
    while offset < len(data):
        start = data.index(b"\r\n\r\n", offset) + 4
        version, *lines = data[offset : start - 4].decode().split("\r\n")
        fields = {
            name.lower(): value
            for name, value in (line.split(": ", 1) for line in lines)
        }
        stop = start + int(fields["content-length"])
        assert (
            version in ("WARC/1.0", "WARC/1.1") and data[stop : stop + 4] == b"\r\n\r\n"
        )
        yield offset, stop + 4 - offset, fields, data[start:stop]
        offset = stop + 4


def make_adversarial_block(rng, depth=0):
    generators = [
        lambda: rng.randbytes(rng.randrange(120)),
        lambda: b"\r\n" * rng.randrange(4),
        lambda: b"\nWARC/1." * rng.randrange(1, 3),
        lambda: b"\r\n\r\n" + record(b"", claimed=rng.randrange(400)),
        # Without its terminator, the embedded record ends at the same offset as the enclosing record.
        lambda: b"\n" + record(b"joins the chain")[:-4],
    ]
    if depth < 2:
        generators.append(
            lambda: b"".join(
                record(make_adversarial_block(rng, depth + 1)) for _ in range(3)
            )
        )
    return b"".join(rng.choice(generators)() for _ in range(rng.randrange(3)))


@pytest.mark.parametrize("split_bytes", [211, 1 << 27])
def test_read_warc_ignores_records_embedded_in_payloads(
    spark, tmp_path, configure, spread_out, split_bytes
):
    rng = random.Random(split_bytes)
    files = {
        f"{n}.warc": b"".join(
            record(make_adversarial_block(rng), rng.choice(["1.0", "1.1"]))
            for _ in range(size)
        )
        for n, size in enumerate([0, 1, 10, 40])
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": "4",
        }
    )
    records_df = read_warc(spark, str(tmp_path)).withColumn(
        "file", substring_index("file", "/", -1)
    )
    assert in_any_order(
        records_df.select("file", "offset", "length", "payload").collect()
    ) == in_any_order(
        (name, offset, length, block)
        for name, data in files.items()
        for offset, length, _, block in parse_records_sequentially(data)
    )


def test_reads_payloads_without_shuffle_after_split_size_change(
    spark, tmp_path, configure, capsys
):
    blocks = [generate_text(n, 20).encode() for n in range(12)]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    payloads_df = read_warc(spark, str(tmp_path)).select("payload")
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    assert sorted(row.payload for row in payloads_df.collect()) == sorted(blocks)
    payloads_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_pointer_jumping_returns_only_nodes_reachable_from_start_nodes(spark):
    edges = [
        *((n, n + 2) for n in range(0, 60, 2)),
        *((n, 40) for n in range(1, 40, 2)),
        (101, 103),
    ]
    start_nodes_df = spark.createDataFrame([(0,), (200,)], "node long")
    reachable_df = find_reachable_nodes(
        start_nodes_df, spark.createDataFrame(edges, "node long, successor long")
    )
    assert sorted(row.node for row in reachable_df.collect()) == [*range(0, 62, 2), 200]


def test_corrupt_archive_raises_if_strict_and_returns_valid_prefix_otherwise(
    spark, tmp_path
):
    valid_record = record(b"good")
    files = {
        "cut": valid_record + record(b"cut short" * 9)[:-20],
        "wrong_length": valid_record * 2
        + record(b"longer than it says", claimed=4)
        + valid_record,
        "no_archive": b"<html>\n" + valid_record,
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    with pytest.raises(
        BrokenArchiveError,
        match=f"wrong_length has no .* at offset {2 * len(valid_record)}$",
    ):
        read_warc(spark, f"{tmp_path}/wrong*")
    recovered_df = read_warc(spark, str(tmp_path), strict=False)
    assert in_any_order(
        recovered_df.select(substring_index("file", "/", -1), "offset").collect()
    ) == [
        ("cut", 0),
        ("wrong_length", 0),
        ("wrong_length", len(valid_record)),
    ]


def test_reads_multi_member_gzip_and_folded_headers(spark, tmp_path):
    folded_record = record(b"second").replace(
        b"WARC-Type", b"X-Note: one\r\n\t two \r\nWARC-Type"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(record(record(b"first"))) + gzip.compress(folded_record)
    )
    records_df = (
        read_warc(spark, str(tmp_path))
        .orderBy("offset")
        .select("payload", header_field("x-note"))
    )
    assert list(map(tuple, records_df.collect())) == [
        (record(b"first"), None),
        (b"second", "one two"),
    ]


def test_write_warc_conforms_to_format_and_round_trips_payloads(spark, tmp_path):
    nested_payload = bytes(range(256)) * 4 + b"\r\n\r\n" + record(b"inside") * 2
    rows = [
        (1, "http://a/x y\r\nWARC/1.1", nested_payload),
        (2, None, nested_payload),
        (3, "http://c/WARC/1.0", b"\xff\r\n"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html binary")
    write_warc(pages_df, f"{tmp_path}/out", NOON_UTC, records_per_file=2)
    data = b"".join(file.read_bytes() for file in (tmp_path / "out").glob("part-*"))
    headers = {
        int(fields["x-page-id"]): fields
        for _, _, fields, _ in parse_records_sequentially(data)
    }
    assert data.count(nested_payload) == 1
    assert headers[1]["warc-target-uri"] == "http://a/x%20y%0D%0AWARC/1.1"
    assert (
        headers[1]["warc-refers-to"]
        == headers[2]["warc-record-id"]
        != headers[1]["warc-record-id"]
    )
    assert (
        headers[1]["warc-payload-digest"] == f"sha1:{sha1(nested_payload).hexdigest()}"
    )
    assert (headers[1]["warc-profile"], headers[2]["warc-target-uri"]) == (
        REVISIT_PROFILE,
        "about:blank",
    )
    assert {fields["warc-date"] for fields in headers.values()} == {
        "2024-07-01T12:00:00Z"
    }

    records_df = read_warc(spark, f"{tmp_path}/out")
    resolved_df = resolve_revisits(records_df).select(
        "page_id", "original_page_id", "payload"
    )
    assert in_any_order(resolved_df.collect()) == [
        (1, 2, nested_payload),
        (2, None, nested_payload),
        (3, None, b"\xff\r\n"),
    ]
    orphan_revisit = resolve_revisits(records_df.filter("page_id = 1")).first()
    assert (orphan_revisit.original_page_id, orphan_revisit.payload) == (None, None)


def test_round_trip_report_handles_edge_cases_and_empty_input(
    spark, tmp_path, spread_out
):
    small_text = "é" * 499 + "x"
    large_text = "é" * 500
    duplicate_text = generate_text(1, 300)
    huge_text = generate_text(2, 200_000)
    texts = [None, "", small_text, small_text, huge_text, *[large_text] * 40]
    rows = [
        (n, None if n % 2 else f"http://a/{n}", text) for n, text in enumerate(texts)
    ]
    rows += [(None, "http://a/", large_text), *[(50, "http://b/", duplicate_text)] * 2]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "content"], lit("x"))
    )
    pages_df.write.parquet(f"{tmp_path}/odd/pages.parquet")
    pages_df.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_text and page_id != 44
        type_and_original_id = ("revisit", 44) if is_revisit else ("response", None)
        return page_id, len(payload), sha1(payload).hexdigest(), *type_and_original_id

    report_df, empty_report_df = (
        warc_round_trip_report(spark, f"{tmp_path}/{name}") for name in ("odd", "none")
    )
    assert in_any_order(report_df.collect()) == in_any_order(
        make_expected_row(n, html) for n, _, html in rows
    )
    assert (empty_report_df.collect(), empty_report_df.dtypes) == ([], report_df.dtypes)
