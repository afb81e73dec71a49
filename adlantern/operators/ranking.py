"""Skew-tolerant ranking and running totals that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from adlantern.functions import ColumnOrName
from adlantern.session import shuffle_partitions
from adlantern.sources.scratch import materialize

# Number of salted partial top-N results that one task merges.
_FAN_IN = 256


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with a 1-based rank in `place`.

    For small `n`, Spark's window group limit already prunes each group map-side. Above that
    threshold, groups are salted first and the partial top-N results are merged.
    """
    spark = rows.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = shuffle_partitions(spark)
        while num_salts > 1:
            salt = pmod(xxhash64(*rows.columns), lit(num_salts))
            rows = _rank_and_limit(rows, [*group_cols, salt], order_by, n).drop("place")
            num_salts //= _FAN_IN
    return _rank_and_limit(rows, group_cols, order_by, n)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by `order_by`. Each map task shuffles one row per group."""
    return _rank_and_limit(rows, group_cols, order_by, 1).drop("place")


def _rank_and_limit(
    rows: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {n}")


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    /,
    **measures: Column,
) -> DataFrame:
    """Add each measure's cumulative sum as `running_<name>` and its group total as `total_<name>`.

    Rows are range-partitioned, so a large group (or the whole table if `group_cols` is empty) spans
    many tasks. Each partition is summed independently, then offset using a window over the partition
    subtotals. Measures must not be null; group keys may be.
    """
    # A struct key makes the join null-safe. The literal is a placeholder for empty `group_cols`.
    range_key = struct(
        struct(lit(0), *group_cols).alias("group"), spark_partition_id().alias("range")
    )
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order_by).withColumn("stretch", range_key)
    )
    group_window = Window.partitionBy("stretch.group")
    offset_window = group_window.orderBy("stretch.range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("stretch")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "stretch",
            *(
                F.sum(name).over(offset_window).alias(f"running_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, "stretch", "left").select(
        *rows.columns,
        *(
            (zeroifnull(f"running_{name}") + F.sum(measure).over(running_window)).alias(
                f"running_{name}"
            )
            for name, measure in measures.items()
        ),
        *(f"total_{name}" for name in measures),
    )
