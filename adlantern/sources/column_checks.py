"""Schema validation for exports. A missing column would otherwise silently read as all nulls."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.dataset import dataset
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    isnull,
    json_object_keys,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from adlantern.session import run_concurrently
from adlantern.sources.exports import (
    STORED_TABLE_FORMAT,
    IncompleteExportError,
    declared_schema,
    detect_export_format,
    read_table,
)
from adlantern.sources.tables import StoredTable


def require_columns(spark: SparkSession, exports_dir: str, name: str) -> None:
    """Raise if any Parquet or ORC file in an export is missing a declared column or nested field.

    JSON writers may omit null fields, so for JSON each column only has to appear in at least one line.
    """
    file_format = detect_export_format(spark, exports_dir, name)
    expected_schema = declared_schema(name)
    path = f"{exports_dir}/{name}.{file_format}"
    if file_format == "json":
        lines = spark.read.text(path).where("trim(value) != ''")
        if not lines.isEmpty():
            json_keys = lines.select(explode(json_object_keys("value")).alias("member"))
            found_keys = (
                json_keys.where(col("member").isin(expected_schema.names))
                .distinct()
                .collect()
            )
            _require_columns(
                name, expected_schema.names, (row.member for row in found_keys), path
            )
        return
    if file_format == STORED_TABLE_FORMAT:
        schemas = {name: StoredTable(spark, f"{exports_dir}/{name}").read().schema}
    else:
        files = read_table(spark, exports_dir, name, file_format).inputFiles()
        schemas = _distinct_schemas(spark, files, file_format)
    for source, schema in schemas.items():
        _require_columns(
            name, _field_paths(expected_schema), _field_paths(schema), source
        )


def _require_columns(
    name: str, expected: Iterable[str], actual: Iterable[str], source: str
) -> None:
    if missing := sorted(set(expected) - set(actual)):
        raise IncompleteExportError(
            f"export {name} lacks {', '.join(missing)} in {source}"
        )


def _distinct_schemas(
    spark: SparkSession, files: list[str], file_format: str
) -> dict[str, StructType]:
    """Return every schema found in the files, keyed by a representative file path.

    Spark launches a job per footer it reads, so it is only used for the first file and for files on
    storage that Arrow can't access. All other footers are read with Arrow on the executors.
    """

    def read_footer_schema(path: str) -> str | None:
        try:
            return from_arrow_schema(dataset(path, format=file_format).schema).json()
        except (OSError, ValueError, TypeError, pa.ArrowException):
            return None

    def read_footer_schemas(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_footer_schema, paths.to_pylist()), pa.string())

    schemas, spark_paths = {}, files[:1]
    if arrow_paths := files[1:]:
        file_schemas = spark.createDataFrame(
            pa.table({"path": arrow_paths})
        ).withColumn("schema", arrow_udf(read_footer_schemas, "string")("path"))
        schema_groups = file_schemas.groupBy(
            "schema", when(isnull("schema"), col("path"))
        ).agg(F.min("path"))
        for schema, _, path in schema_groups.collect():
            if schema:
                schemas[path] = StructType.fromJson(json.loads(schema))
            else:
                spark_paths.append(path)
    spark_schemas = run_concurrently(
        spark,
        lambda path: spark.read.load(unquote(path), file_format).schema,
        spark_paths,
    )
    return schemas | dict(zip(spark_paths, spark_schemas))


def _field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            path = prefix + field.name.lower()
            yield path
            yield from _field_paths(field.dataType, f"{path}.")
