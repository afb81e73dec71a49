"""Read WARC archives in parallel, regardless of file size or payload content.

Spark's text reader splits each file before every line that looks like the start of a record, so a large file
is spread across tasks and any storage is supported. `record_chains` then verifies which pieces are records.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    decode,
    expr,
    instr,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

from adlantern.llm.frames import MAX_BROADCAST_KEYS, checkpoint_and_release_shuffles
from adlantern.llm.record_chains import Chains, verify_chains
from adlantern.llm.tasks import map_rows
from adlantern.llm.warc_writer import PAGE_ID_FIELD
from adlantern.operators.joins import broadcast_if_small, lookup_join

_MAGIC, _BLANK_LINE = b"WARC/1.", b"\r\n\r\n"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)

_NUMBERS = (
    "split_start",
    "split",
    "run",
    "piece",
    "offset",
    "size",
    "header_size",
    "length",
    "closed",
)
_PIECES = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(_NUMBERS, pa.int64()),
        "key": pa.binary(),
        "data": pa.binary(),
    }
)


class BrokenArchiveError(ValueError):
    """Raised when a file has truncated or malformed data where a record should begin."""


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the records of all WARC 1.0 and 1.1 files in a directory or matching a glob pattern.

    Each record has `file`, `offset` and `length`; `record_type`, `record_id`, `target_uri`, `refers_to` and
    `page_id`, each null if the field is missing; the full `header` (see `header_field`); the `block`; and the
    `payload`, which is the block without any HTTP headers. Record-like content inside a block, even a nested
    archive, stays part of that block. Records are never truncated, duplicates are kept, and empty files
    yield no records.

    A truncated file or an incorrect length raises `BrokenArchiveError`. If `strict` is false, the records
    before the corruption are returned instead. A `.gz` file is decompressed by a single task, and its
    offsets refer to the decompressed bytes.
    """
    raw_pieces = spark.read.text(path, lineSep=f"\n{_MAGIC.decode()}").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        col("value").cast("binary"),
    )
    candidates = map_rows(raw_pieces, _scan_candidates, _PIECES)
    pieces = checkpoint_and_release_shuffles(candidates.drop("data"))
    chains = verify_chains(pieces)
    if strict and (chain_break := chains.breaks.first()):
        raise BrokenArchiveError(
            f"{chain_break.file} has no whole record at offset {chain_break.offset}"
        )
    return _parse_records(_assemble_records(candidates, pieces, chains))


def _assemble_records(
    candidates: DataFrame, pieces: DataFrame, chains: Chains
) -> DataFrame:
    """Return the verified records with their bytes, read in a second scan of the files.

    That scan may split the files differently, so the join key is `key`, a hash of file path and content.
    A unique piece that is a complete record needs no reassembly, and Spark only runs the join for its
    offset if that column is used.
    """
    pieces = lookup_join(pieces, chains.entries, "run").withColumn(
        "offset", expr("base + offset")
    )
    is_plain = expr("count(*) = 1 AND count_if(piece >= entry AND length = closed) = 1")
    key_summary = pieces.groupBy("key").agg(
        F.min("offset").alias("offset"), is_plain.alias("is_plain")
    )
    reassembly_keys = broadcast_if_small(
        checkpoint_and_release_shuffles(
            key_summary.filter("NOT is_plain").select("key")
        ),
        MAX_BROADCAST_KEYS,
    )
    columns = ["file", "offset", "length", "header_size", "data"]
    plain_records = (
        candidates.drop("offset")
        .join(reassembly_keys, "key", "anti")
        .join(key_summary, "key", "left")
        .select(columns)
    )
    if reassembly_keys.isEmpty():
        return plain_records

    contents = checkpoint_and_release_shuffles(
        candidates.join(reassembly_keys, "key", "semi")
        .select("key", "data")
        .dropDuplicates(["key"])
    )
    pieces = lookup_join(pieces, contents, "key", "inner")
    continuation_data = (
        pieces.join(chains.continuations, "piece")
        .groupBy(col("record").alias("piece"))
        .agg(expr("listagg(data) WITHIN GROUP (ORDER BY number) AS rest"))
    )
    reassembled = pieces.filter("piece >= entry").join(
        continuation_data, "piece", "left"
    )
    reassembled = reassembled.filter("length = closed OR rest IS NOT NULL")
    return plain_records.union(
        reassembled.withColumn("data", expr("data || coalesce(rest, X'')")).select(
            columns
        )
    )


def header_field(name: str) -> Column:
    """Return the first value of the case-insensitive field `name` in a record's `header`, or null if absent."""
    pattern = rf"(?i)\r\n\Q{name}\E:[ \t]*((?:[^\r]++|\r\n[ \t])*+)"
    unfolded = regexp_replace(regexp_extract("header", pattern, 1), r"\r\n[ \t]+", " ")
    return nullif(btrim(unfolded, lit(" \t")), lit(""))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` and `original_page_id` from the record it references.

    These are null if the referenced record is missing. If several records share its id, an arbitrary one is
    used. Other records are unchanged. Multiple revisits may reference the same record.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    referenced_ids = checkpoint_and_release_shuffles(
        revisits.selectExpr("refers_to AS record_id").distinct()
    )
    originals = (
        non_revisits.join(referenced_ids, "record_id", "left_semi")
        .select(
            col("record_id").alias("refers_to"),
            col("page_id").alias("original_page_id"),
            *columns,
        )
        .dropDuplicates(["refers_to"])
    )
    resolved = lookup_join(
        revisits.drop("original_page_id", *columns), originals, "refers_to"
    )
    return non_revisits.withColumn(
        "original_page_id", lit(None).cast("long")
    ).unionByName(resolved)


def _scan_candidates(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each piece with its delimiter restored and its declared length, which locates the next record.

    The last piece of a file is indistinguishable from the others, so it gets an extra trailing line feed.
    """
    for (file, split_start), split_rows in groupby(rows, itemgetter(0, 1)):
        key_prefix, split_id, run_id, offset = f"{file}\0".encode(), None, None, 0
        for _, _, piece_id, value in split_rows:
            data = b"".join((_MAGIC if split_start or offset else b"", value, b"\n"))
            header_size, length = _parse_declared_sizes(data)
            terminator_ends = (
                end
                for end in (len(data), len(data) - 1)
                if data.endswith(_BLANK_LINE, 0, end)
            )
            terminated_length = next(terminator_ends, None)
            split_id, run_id = (
                piece_id if first_id is None else first_id
                for first_id in (split_id, run_id)
            )
            sizes = (len(data), header_size, length, terminated_length)
            key = xxhash.xxh3_128_digest(key_prefix + data)
            yield file, split_start, split_id, run_id, piece_id, offset, *sizes, key, data
            offset += len(data)
            if length is None or length != terminated_length:
                run_id = None


def _parse_declared_sizes(data: bytes) -> tuple[int, int] | tuple[None, None]:
    """Return the header size and total record size, or (None, None) if `data` does not start with a header."""
    header_size = data.find(_BLANK_LINE) + len(_BLANK_LINE)
    if data.startswith(_VERSIONS) and (
        length_match := _CONTENT_LENGTH.search(data, 0, header_size)
    ):
        return header_size, header_size + int(length_match[1]) + len(_BLANK_LINE)
    return None, None


def _parse_records(records: DataFrame) -> DataFrame:
    records = records.selectExpr(
        *("file", "offset", "length"),
        "make_valid_utf8(string(substring(data, 1, int(header_size)))) AS header",
        f"substring(data, int(header_size) + 1, int(length - header_size) - {len(_BLANK_LINE)}) AS block",
    )
    # Latin-1 maps each byte to one character, so the position found is a byte offset.
    http_header_end = instr(decode("block", "ISO-8859-1"), _BLANK_LINE.decode())
    body_start = coalesce(
        nullifzero(http_header_end) + len(_BLANK_LINE), F.length("block") + 1
    )
    is_http = lower(header_field("Content-Type")).startswith("application/http")
    return records.select(
        *("file", "offset", "length"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Target-URI").alias("target_uri"),
        header_field("WARC-Refers-To").alias("refers_to"),
        header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        *("header", "block"),
        when(is_http, substr("block", body_start))
        .otherwise(col("block"))
        .alias("payload"),
    )
