"""Generate insights with a caller-supplied language model.

A request is a prompt plus attachments, which are folders of CSV files written by Spark. This gives the
model the full digest at any size without collecting a large one in a single task. A small attachment may
instead be inlined in the request as text, and is written to a temporary folder for the duration of the call.
Requests are identified by a checksum of the attached rows rather than their paths, so a cached response is
reused exactly when the model's input would be the same.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    desc,
    lit,
    map_filter,
    md5,
    octet_length,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from adlantern.functions.checksums import ordered_checksum, rows_checksum
from adlantern.operators.insights import (
    MAX_HEADLINE_LENGTH,
    LINE_OVERHEAD_BYTES,
    PROMPTS,
    build_summary_prompt,
)
from adlantern.operators.joins import broadcast_if_small, lookup_join
from adlantern.operators.service_calls import CALLS_PER_SECOND, call_with_cache
from adlantern.session import run_concurrently
from adlantern.sources.csv_files import (
    to_csv_line,
    collect_csv_text,
    export_digest_csv,
    read_digest_csv,
)
from adlantern.sources.scratch import materialize
from adlantern.sources.tables import StoredTable

HEADLINE_PROMPT = (
    f"Give this summary a one-sentence headline of at most {MAX_HEADLINE_LENGTH} characters "
    "that makes a manager read on.\n\n"
)

# A language model takes a prompt and a mapping of attachment names to CSV folders, and returns text.
Model = Callable[[str, Mapping[str, str]], str]

# An account name's rows are inlined in its request if collecting them takes at most this many bytes.
MAX_INLINE_BYTES = 1 << 17
# Maximum number of keys to broadcast for names over the inline limit. Beyond this, a shuffle join is used.
_MAX_BROADCAST_NAMES = 500_000
# The partition of an exported digest shared by all account names whose rows are inlined.
_SMALL_NAMES_PARTITION = "small"


def prepare_report_request(
    source_table: str, attachments: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Export a report's `digest`, `ranking` and optional `best_campaign`, and return a single request for them."""
    highlights = "the three accounts of the attached ranking to act on first, and its best account"
    if "best_campaign" in attachments:
        highlights += ", and also the attached best covered campaign, with what such coverage gains a campaign"
    spark = attachments["digest"].sparkSession

    def export_attachment(name: str) -> str:
        export_digest_csv(attachments[name], f"{folder}/{name}")
        exported = read_digest_csv(spark, f"{folder}/{name}", attachments[name].schema)
        return f"{name} {exported.agg(rows_checksum(exported)).first()[0]}"

    checksums = run_concurrently(spark, export_attachment, sorted(attachments))
    folders = create_map(
        *(lit(text) for name in attachments for text in (name, f"{folder}/{name}"))
    )
    return spark.range(0, 1, 1, 1).select(
        ordered_checksum(*map(lit, (source_table, *checksums))).alias("request"),
        lit(source_table).alias("source_table"),
        lit(build_summary_prompt(source_table, highlights)).alias("prompt"),
        folders.alias("attachments"),
    )


def prepare_account_requests(
    source_table: str, digest: DataFrame, folder: str, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Export a digest partitioned by account name, and return one request per name, including null.

    A name over the inline limit gets its own partition, written in parallel and listed in `attachments`.
    The other names share one partition, and each request has its rows inlined in `enclosures`. The file
    count therefore scales with the digest size rather than the number of names.
    If `aggregates` are given, each request also gets a `totals` row computed over that name's rows.
    """
    keyed_digest = _by_name(digest)
    size_bytes = F.sum(octet_length(to_csv_line(digest.columns)) + LINE_OVERHEAD_BYTES)
    accounts = materialize(
        keyed_digest.groupBy("name_key", "account_name").agg(
            rows_checksum(digest).alias("digest"),
            (size_bytes > MAX_INLINE_BYTES).alias("large"),
        )
    )
    large_accounts = broadcast_if_small(
        accounts.filter("large").select("name_key", "large"), _MAX_BROADCAST_NAMES
    )
    flagged_rows = lookup_join(keyed_digest, large_accounts, "name_key")
    partition_key = when(col("large"), col("name_key")).otherwise(
        _SMALL_NAMES_PARTITION
    )
    export_rows = flagged_rows.select(*digest.columns, partition_key.alias("name_key"))
    export_digest_csv(export_rows.hint("rebalance", "name_key"), folder, "name_key")

    inline_groups = flagged_rows.filter("large IS NULL").groupBy("name_key")
    accounts = accounts.join(
        inline_groups.agg(collect_csv_text(digest.columns).alias("digest_text")),
        "name_key",
        "left",
    )
    attachment_names = ["digest"]
    if aggregates:
        attachment_names.append("totals")
        totals = materialize(keyed_digest.groupBy("name_key").agg(*aggregates))
        export_digest_csv(totals, f"{folder}/_totals")
        totals_exprs = rows_checksum(totals).alias("totals"), collect_csv_text(
            totals.columns[1:]
        ).alias("totals_text")
        accounts = accounts.join(
            totals.groupBy("name_key").agg(*totals_exprs), "name_key"
        )
    prompt = build_summary_prompt(
        source_table, "the three campaigns to act on first, and what to change"
    )
    return accounts.select(
        ordered_checksum(lit(source_table), "name_key", *attachment_names).alias(
            "request"
        ),
        lit(source_table).alias("source_table"),
        "account_name",
        lit(prompt).alias("prompt"),
        _map_without_nulls(
            {"digest": when(col("large"), _name_partition_path(folder))}
        ).alias("attachments"),
        _map_without_nulls(
            {name: col(f"{name}_text") for name in attachment_names}
        ).alias("enclosures"),
    )


def export_insight_requests(
    source_table: str, digest: DataFrame, folder: str
) -> DataFrame:
    """Export a digest partitioned by account name for an external model, and return one request per name.

    Each request has a `row_count`, the number of distinct `campaign_names`, the `prompt`, the `payload_folder`
    and a `checksum` of the prompt and rows. Read in filename order, a folder's CSV files are sorted by date
    descending. Large partitions are written by multiple tasks.
    """
    keyed_digest = _by_name(digest)
    prompt = lit(PROMPTS[source_table])
    date_order = [desc("date")] if "date" in digest.columns else []
    # The hash breaks ties to avoid skew, e.g. among rows with the same date and no campaign name.
    sorted_digest = keyed_digest.orderBy(
        "name_key", *date_order, "campaign_name", xxhash64(*digest.columns)
    )
    export_digest_csv(sorted_digest, folder, "name_key")
    return (
        keyed_digest.groupBy(
            "name_key", lit(source_table).alias("source_table"), "account_name"
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("campaign_name").alias("campaign_names"),
            prompt.alias("prompt"),
            _name_partition_path(folder).alias("payload_folder"),
            ordered_checksum(prompt, rows_checksum(digest)).alias("checksum"),
        )
        .drop("name_key")
    )


def _by_name(digest: DataFrame) -> DataFrame:
    """Add `name_key`, a filesystem-safe hash of the free-text account name, and materialize the digest."""
    return materialize(
        digest.withColumn("name_key", md5(to_json(array("account_name"))))
    )


def _name_partition_path(folder: str) -> Column:
    return concat(lit(f"{folder}/name_key="), "name_key")


def _map_without_nulls(entries: Mapping[str, Column]) -> Column:
    full_map = create_map(
        *(part for name, value in entries.items() for part in (lit(name), value))
    )
    return map_filter(full_map, lambda _, value: value.isNotNull())


def generate_insights(
    requests: DataFrame,
    model: Model,
    cache: StoredTable,
    max_per_sec: float = CALLS_PER_SECOND,
) -> DataFrame:
    """Call the model to generate a summary for each request, then a headline for that summary.

    Model errors are logged. Errors and empty responses produce a null, which `validate_insights` rejects.
    Responses are stored in `cache`, keyed by a checksum of the prompt and `request`, so a rerun only calls
    the model for missing responses and for requests whose prompt or attached rows have changed.
    """
    response_schema = StructType.fromDDL("question string, answer string")
    input_cols = [
        name
        for name in ("prompt", "attachments", "enclosures")
        if name in requests.columns
    ]

    def call_model(request: dict) -> dict | None:
        folders = dict(request["attachments"])
        with ExitStack() as stack:
            for name, text in dict(request.get("enclosures", ())).items():
                folders[name] = stack.enter_context(
                    TemporaryDirectory(prefix="adlantern-")
                )
                Path(folders[name], f"{name}.csv").write_bytes(text.encode())
            try:
                response = model(request["prompt"], folders)
            except Exception:
                logging.getLogger("adlantern").exception(
                    "the language model gave no answer"
                )
                return None
        return (
            {"question": request["question"], "answer": response} if response else None
        )

    def add_model_response(df: DataFrame, output_col: str) -> DataFrame:
        df = materialize(
            df.withColumn("question", ordered_checksum("request", "prompt"))
        )
        model_inputs = df.filter("prompt IS NOT NULL").select("question", *input_cols)
        call_with_cache(
            model_inputs.dropDuplicates(["question"]),
            call_model,
            response_schema,
            cache,
            max_per_sec,
        )
        return df.join(
            cache.read().toDF("question", output_col), "question", "left"
        ).drop("question")

    with_summaries = add_model_response(requests, "insights")
    headline_prompt = concat(lit(HEADLINE_PROMPT), "insights")
    with_headlines = add_model_response(
        with_summaries.withColumn("prompt", headline_prompt), "headline"
    )
    return with_headlines.drop("request", *input_cols)
