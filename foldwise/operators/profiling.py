"""Data profiling: column completeness and label distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from foldwise.functions.numeric import quoted


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, the total row count, and its count of non-null, non-NaN values."""
    count_exprs = [
        (
            f"count(nanvl({quoted(field.name)}, null))"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else f"count({quoted(field.name)})"
        )
        for field in df.schema
    ]
    names, types = zip(*df.dtypes)
    totals = df.agg(
        F.count("*").alias("n_rows"),
        F.expr(f"array({', '.join(count_exprs)})").alias("present"),
    )
    return totals.select(
        "n_rows", F.posexplode("present").alias("column_no", "n_present")
    ).select(
        F.get(F.lit(list(names)), F.col("column_no")).alias("column_name"),
        "column_no",
        F.get(F.lit(list(types)), F.col("column_no")).alias("column_type"),
        "n_rows",
        "n_present",
    )


def count_labels(df: DataFrame, group_col: str = "data_set") -> DataFrame:
    """Return each label's row count, share and frequency rank within its group. Lower labels rank first on ties."""
    counts = (
        df.filter(F.col("label").isNotNull())
        .groupBy(group_col, "label")
        .agg(F.count("*").alias("n_rows"))
    )
    window = Window.partitionBy(group_col)
    return counts.withColumns(
        {
            "share": F.col("n_rows") / F.sum("n_rows").over(window),
            "label_rank": F.row_number().over(
                window.orderBy(F.desc("n_rows"), "label")
            ),
        }
    )
