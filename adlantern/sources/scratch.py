"""Materialize intermediate tables on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adlantern.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder inside `spark.checkpoint.dir` that lasts as long as its scope or the application.

    Only a local session may do without the setting: executors on other machines would not see
    this machine's temporary folder. On a cluster, a `file:` path must be mounted on every machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = TemporaryFolder(spark, checkpoint_dir or f"file://{tempfile.gettempdir()}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. They must not be read afterwards."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, *stored_by: str) -> DataFrame:
    """Eagerly write `rows` to a scratch folder, partitioned by `stored_by`, and read them back.

    This truncates the lineage like a checkpoint. Using Parquet also provides size statistics for
    join planning, and enables column and partition pruning in downstream reads.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet(folder, "append", list(stored_by) or None)
    return spark.read.schema(rows.schema).parquet(folder)
