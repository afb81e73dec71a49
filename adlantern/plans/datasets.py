"""Registers the published tables under persistent catalog names for SQL-only consumers."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adlantern.operators.profiles import profile_columns
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import LOCATIONS, REPORTS, Catalog
from adlantern.plans.dashboard import publish_dashboard_tables
from adlantern.plans.insights import INSIGHT_LOG
from adlantern.session import run_concurrently
from adlantern.sources.lasting_names import PersistentCatalogName
from adlantern.sources.tables import StoredTable

DEFAULT_DATASET = "ads"


def dataset_names(dataset: str = DEFAULT_DATASET) -> dict[str, str]:
    """Map each qualified table name in a dataset to its path relative to the output directory."""
    extracts = {
        f"{dataset}.{location.removeprefix('raw/extract_')}": location
        for name, location in LOCATIONS.items()
        if name not in ("accounts", "links") and location.startswith("raw/")
    }
    return {
        **extracts,
        f"{dataset}_reference_data.exchange_rates": LOCATIONS["exchange_rates"],
        **{f"{dataset}_bq.{name}": LOCATIONS[name] for name in REPORTS},
        f"{dataset}_bq.insights": INSIGHT_LOG,
    }


def register_dataset(
    spark: SparkSession, out_dir: str, dataset: str = DEFAULT_DATASET
) -> list[str]:
    """Register the published tables from `dataset_names` in the Spark catalog and return their names.

    This only needs to run once: later jobs that write a table on this catalog repoint its name, though never
    to a provisional version. If any name conflicts with an unrelated object, nothing is registered.
    """
    tables = {
        name: StoredTable(spark, f"{out_dir}/{path}")
        for name, path in dataset_names(dataset).items()
    }
    for name in tables:
        PersistentCatalogName(spark, name).require_free()
    published = [name for name, table in tables.items() if table.exists()]
    run_concurrently(spark, lambda name: tables[name].give_name(name), published)
    return published


def publish_catalog_tables(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    dataset: str = DEFAULT_DATASET,
) -> DataFrame:
    """Publish pending tables and insights, register them in the Spark catalog, and profile their columns.

    The data must live as long as its catalog entries. Without an `out_dir`, tables therefore go to a scratch
    directory only if the Spark catalog is in-memory, and otherwise to a new directory in the warehouse.
    """
    if out_dir is None and not _catalog_is_in_memory(spark):
        out_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/adlantern-{uuid4().hex}"
    catalog = publish_dashboard_tables(Catalog(spark, exports_dir, out_dir, period))

    def profile_table(name: str) -> DataFrame:
        schema_name, table_name = map(lit, name.split("."))
        profile = profile_columns(spark.sql("SELECT * FROM IDENTIFIER(?)", [name]))
        return profile.select(
            schema_name.alias("schema_name"), table_name.alias("table_name"), "*"
        )

    names = register_dataset(spark, catalog.out_dir, dataset)
    return reduce(DataFrame.union, run_concurrently(spark, profile_table, names))


def _catalog_is_in_memory(spark: SparkSession) -> bool:
    catalog_plugin = spark.conf.get(
        f"spark.sql.catalog.{spark.catalog.currentCatalog()}", None
    )
    catalog_impl = spark.conf.get("spark.sql.catalogImplementation")
    return catalog_impl == "in-memory" and catalog_plugin in (None, "builtin")
