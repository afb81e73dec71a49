"""Write web pages to WARC 1.1 archives, deduplicating large payloads."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from adlantern.llm.frames import (
    WHITE_SPACE,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from adlantern.operators.joins import lookup_join

# The standard profile for identical-payload revisits, and our custom header field for the page id.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-ID"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 50_000,
    compression: str = "none",
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to archives in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    a response record, and the others become revisits that reference it. Smaller payloads are always responses.

    `html` may be string or binary of any length, and null is treated as empty. A null or empty URL becomes
    `about:blank`, and whitespace in URLs is percent-encoded. A null id sorts lowest, and its record omits the
    page id field. Duplicate rows produce identical records, other columns are ignored, and empty input
    produces an empty archive.

    Files come from Spark's text writer, so on any storage they appear only after their task succeeds, and
    they use Spark's default names. `gzip` compresses each file as a whole. A naive `captured_at` is taken as UTC.
    """
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        _target_uri().alias("uri"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256. SHA-1 has known collisions, so it is only recorded in the header.
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    originals = checkpoint_and_release_shuffles(
        rows.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "uri")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    records = lookup_join(rows, originals, "content").select(
        _serialize_record(captured_at).cast("string")
    )
    writer = records.write.options(
        maxRecordsPerFile=records_per_file, compression=compression
    )
    writer.text(output_dir, lineSep="\r\n\r\n")


def _target_uri() -> Column:
    def percent_encode(uri: Column, char: str) -> Column:
        return replace(uri, lit(char), lit(f"%{ord(char):02X}"))

    return reduce(
        percent_encode,
        WHITE_SPACE,
        coalesce(nullif("url", lit("")), lit("about:blank")),
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Serialize a record to bytes, excluding the two terminating CRLFs."""
    page_id = col("page_id")
    uri = col("uri")
    original = col("original")
    is_revisit = original.isNotNull() & (original != struct("page_id", "uri"))
    http_header = format_string(_HTTP_HEAD, length("payload"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, uri, captured_at_utc),
        "WARC-Date": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original.page_id, original.uri, captured_at_utc)
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, original.uri),
        PAGE_ID_FIELD: page_id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    # A null field value produces a null line, which concat_ws skips.
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    headers = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
    return concat(headers.cast("binary"), body)


def _record_id(page_id: Column, uri: Column, captured_at: datetime) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and task retries are deterministic."""
    name = concat_ws(" ", page_id, uri, F.hex("content"), lit(captured_at.isoformat()))
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
