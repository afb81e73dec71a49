"""Rate-limited, cached calls to external services from Spark tasks.

The caller supplies the client as a function; the library ships none. Responses are persisted after each
batch, so a failed or interrupted job resumes where it left off. A lost task repeats its share of one
batch, so the function must be idempotent.
"""

from __future__ import annotations

import time
import traceback
from collections.abc import Callable, Iterator, Mapping
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from adlantern.operators.joins import lookup_join
from adlantern.sources.scratch import materialize, scratch_scope
from adlantern.sources.tables import StoredTable

CALLS_PER_SECOND = 100.0
# Each batch is sized to take about this many seconds at the rate limit.
SLICE_SECONDS = 300.0

# Takes a request row and returns a response row, or None to leave the request pending.
ServiceCall = Callable[[dict], Mapping | None]


class ServiceError(RuntimeError):
    """Raised when an external service call fails. Earlier responses have been persisted."""


def call_per_row(
    requests: DataFrame, call: ServiceCall, schema: StructType, max_per_sec: float
) -> DataFrame:
    """Call the service for each request row. Materialize the result: every action repeats the calls.

    Requests are repartitioned across a fixed number of tasks, each throttled to an integer share of
    the rate limit. Each task also waits before its first call, so the per-second limit holds
    regardless of task scheduling.

    If a call raises or its response doesn't match the schema, the task emits a row with only `_error` set
    and stops. Failing the task instead would make Spark discard its responses and retry all its calls.
    """
    if max_per_sec <= 0:
        raise ValueError("max_per_sec must be positive")
    num_tasks = int(
        max(1, min(requests.sparkSession.sparkContext.defaultParallelism, max_per_sec))
    )
    min_interval = 1 / (max_per_sec // num_tasks or max_per_sec)
    output_schema = StructType([*schema, StructField("_error", StringType())])
    arrow_type = pa.struct(to_arrow_schema(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_call_time, failed = time.monotonic(), False
        for batch in batches:
            responses = []
            for request in [] if failed else batch.to_pylist():
                if (delay := last_call_time + min_interval - time.monotonic()) > 0:
                    time.sleep(delay)
                last_call_time = time.monotonic()
                try:
                    if (response := call(request)) is not None:
                        responses.append(pa.scalar(dict(response), arrow_type))
                except Exception:
                    responses.append(
                        pa.scalar(
                            {"_error": f"{request}\n{traceback.format_exc()}"},
                            arrow_type,
                        )
                    )
                    failed = True
                    break
            yield pa.RecordBatch.from_struct_array(pa.array(responses, arrow_type))

    return requests.repartition(num_tasks).mapInArrow(process_partition, output_schema)


def call_with_cache(
    requests: DataFrame,
    call: ServiceCall,
    schema: StructType,
    cache: StoredTable,
    max_per_sec: float = CALLS_PER_SECOND,
    slice_seconds: float = SLICE_SECONDS,
) -> None:
    """Call the service for requests missing from `cache`, appending the responses after each batch.

    The schema's first column is the key, which must be unique among the requests. A failed call raises
    `ServiceError` at the end of its batch, after all responses received so far have been persisted.
    """
    with scratch_scope():
        pending = requests.join(
            cache.create(schema).read(), schema.names[0], "left_anti"
        )
        for batch in _split_into_batches(
            materialize(pending), schema.names[0], max(1, max_per_sec * slice_seconds)
        ):
            responses = materialize(call_per_row(batch, call, schema, max_per_sec))
            cache.append(responses.where("_error IS NULL").drop("_error"))
            if failure := responses.where("_error IS NOT NULL").first():
                raise ServiceError(f"the service failed on {failure['_error']}")


def _split_into_batches(df: DataFrame, key: str, batch_size: float) -> list[DataFrame]:
    """Split a materialized DataFrame into independently readable batches of about `batch_size` rows."""
    num_batches = ceil(df.count() / batch_size)
    if num_batches <= 1:
        return [df] * num_batches
    bucketed = df.withColumn("slice", pmod(xxhash64(key), num_batches)).hint(
        "rebalance", "slice"
    )
    staged = materialize(bucketed, "slice")
    return [
        staged.where(col("slice") == batch_id).drop("slice")
        for batch_id in range(num_batches)
    ]


def lookup_distinct_keys(
    df: DataFrame,
    key: str,
    fetch: Callable[[str], Mapping],
    fields_ddl: str,
    cache: StoredTable,
    max_per_sec: float = CALLS_PER_SECOND,
    slice_seconds: float = SLICE_SECONDS,
) -> DataFrame:
    """Enrich each row with the columns in `fields_ddl`, calling `fetch` once per distinct key.

    Null and empty keys are skipped. Responses are persisted in `cache`, so neither reading the result
    nor a later run refetches a key. They are staged in the table's draft until all calls finish: a
    failed call publishes nothing, and the next run fetches only the remaining keys.
    """
    schema = StructType.fromDDL(f"{key} string, {fields_ddl}")
    keys = df.select(key).where(col(key) != "").distinct()
    call_with_cache(
        keys,
        lambda row: {**fetch(row[key]), **row},
        schema,
        cache.draft,
        max_per_sec,
        slice_seconds,
    )
    cache.draft.compact()
    cache.confirm()
    return lookup_join(df, cache.read(), key).select(*df.columns, *schema.names[1:])
