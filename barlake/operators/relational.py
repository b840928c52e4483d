"""Small relational helpers used across the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns in the table's order and types (values unchanged apart from
    the cast); extra columns are dropped."""
    return df.to(schema)


def rows_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULLs never match."""
    return df.filter(F.col(column) == F.lit(value))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name: duplicates and NULLs are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)
