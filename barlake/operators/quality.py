"""Data-quality checks: not-null, unique, primary key, row-count gate.

Every check is one aggregation over its table (all not-null columns of a
table in a single pass), so a check suite costs one scan per table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyTableError(RuntimeError):
    """The row-count gate found no rows; nothing downstream may run."""


class ChecksFailed(RuntimeError):
    """At least one declared check failed. ``report`` holds the written report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def not_null_report(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, check_name='not_null', failures, passed``
    with failures = rows whose column is NULL (NaN is not NULL)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(columns)]
    )
    return counts.select(F.inline(pairs)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.lit("not_null").alias("check_name"),
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, compared
    exactly as text: ``value, occurrences``. No rows means the check passes."""
    v = F.col(column).cast("string")
    return (
        df.select(v.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def primary_key_violations(df: DataFrame, key: Sequence[str] = ("symbol", "date")) -> DataFrame:
    """Distinct keys (NULL counting as a value) that occur more than once or
    have a NULL part: ``*key, occurrences``."""
    any_null = None
    for k in key:
        e = F.col(k).isNull()
        any_null = e if any_null is None else any_null | e
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter((F.col("occurrences") > 1) | any_null)
    )


def primary_key_report(df: DataFrame, table_name: str, key: Sequence[str] = ("symbol", "date")) -> DataFrame:
    n = primary_key_violations(df, key).agg(F.count(F.lit(1)).alias("failures"))
    return n.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key)).alias("column_name"),
        F.lit("primary_key").alias("check_name"),
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: all rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def require_rows(df: DataFrame, what: str = "raw table") -> int:
    """The row-count gate: the number of rows, or ``EmptyTableError``."""
    n = int(row_count(df).first()[0])
    if n == 0:
        raise EmptyTableError(f"the {what} is empty; stopping before any model runs")
    return n


def failed_checks(report: DataFrame) -> int:
    return int(report.filter(~F.col("passed")).agg(F.count(F.lit(1))).first()[0])
