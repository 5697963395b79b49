"""Generic table steps: literal grids, previews, set difference and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def interval_grid(spark: SparkSession, n: int = 288, name: str = "interval") -> DataFrame:
    """Dense grid of integers 1..n (inclusive) as an INT column, generated on executors."""
    return spark.range(1, n + 1).select(F.col("id").cast("int").alias(name))


def literal_table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """A small table from literal rows with an explicit schema (ints stay INT)."""
    return spark.createDataFrame(list(rows), ddl)


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """A bounded, ordered preview of a result."""
    return df.orderBy(*keys).limit(n)


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """EXCEPT DISTINCT: distinct rows of ``left`` absent from ``right`` (NULLs equal)."""
    return left.subtract(right)


def table_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Reconcile two tables: rows missing on each side (multiset) and whether the
    ordered column names and types agree. One row.
    """
    same_schema = actual.dtypes == expected.dtypes
    if not same_schema:
        spark = actual.sparkSession
        return spark.createDataFrame([(None, None, False)],
                                     "unexpected_rows long, missing_rows long, same_schema boolean")
    unexpected = actual.exceptAll(expected).agg(F.count(F.lit(1)).alias("unexpected_rows"))
    missing = expected.exceptAll(actual).agg(F.count(F.lit(1)).alias("missing_rows"))
    return unexpected.crossJoin(missing).withColumn("same_schema", F.lit(True))
