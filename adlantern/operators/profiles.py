"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame

# IDs are summed like any other number, so cast to decimal to avoid bigint overflow.
_SUM_EXPR_BY_TYPE = {
    "bigint": "sum(CAST(`{}` AS decimal(28, 0)))",
    "double": "sum(`{}`)",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each top-level column's `data_type`, `row_count`, `null_count` and, for bigint or double, `total`.

    Uses a single scan with map-side aggregation. An empty input still yields one row per column.
    """
    profile_exprs = (
        f"struct('{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count, "
        f"count_if(`{name}` IS NULL) AS null_count, "
        f"double({_SUM_EXPR_BY_TYPE.get(data_type, 'NULL').format(name)}) AS total)"
        for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").selectExpr(
        "inline(profiles)"
    )
