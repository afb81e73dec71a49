"""Helpers for passing values to Python tasks and returning Arrow data from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

Value = TypeVar("Value")

# Number of rows materialized as Python objects at a time.
ROW_BATCH_SIZE = 1024


def broadcast_per_worker(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size and return a getter that deserializes it once per Python worker.

    Workers are reused across jobs, so each releases memory freed by earlier tasks before deserializing.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            release_freed_memory()
            cache["value"] = cloudpickle.loads(cache["packed"])
            del cache["packed"]
        return cache["value"]

    return get_value


def release_freed_memory() -> None:
    """Release unused memory from this worker's memory pools to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_spark_type(arrow_type: pa.Schema | pa.DataType) -> DataType:
    """Convert an Arrow type to a Spark type, or an Arrow schema to a Spark struct type."""
    return from_arrow_type(
        pa.struct(arrow_type) if isinstance(arrow_type, pa.Schema) else arrow_type
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through `func`, which takes and returns an iterator of tuples."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for chunk in _as_tuples(batch.columns)
            for row in chunk
        )
        while columns := list(zip(*islice(results, ROW_BATCH_SIZE))):
            yield pa.record_batch(list(map(pa.array, columns, schema.types)), schema)

    return df.mapInArrow(map_partition, to_spark_type(schema))


def map_values(
    func: Callable[..., object], result_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` with the input column values of each row."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array([func(*row) for row in chunk], result_type)
            for chunk in _as_tuples(columns)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return nondeterministic_arrow_udf(apply, to_spark_type(result_type))


def nondeterministic_arrow_udf(
    func: Callable, result_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so Spark won't duplicate it into a downstream filter."""
    return arrow_udf(func, result_type).asNondeterministic()


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array in which list `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. Requires at least one array."""
    return list_array(np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays))


def _as_tuples(columns: Sequence[pa.Array]) -> Iterator[Iterator[tuple]]:
    for offset in range(0, len(columns[0]), ROW_BATCH_SIZE):
        yield zip(
            *(column.slice(offset, ROW_BATCH_SIZE).to_pylist() for column in columns)
        )
