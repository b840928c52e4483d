"""Staging: drop invalid raw bars and derive the daily range and return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.bars import clean_bar_condition, daily_range, daily_return_pct, run_timestamp
from barlake.schemas import RAW_COLUMNS, STAGED_COLUMNS


#: Staged columns that follow from a bar's prices.
DERIVED = ("daily_range", "daily_return_pct")


def derived_columns() -> dict[str, Column]:
    return dict(zip(DERIVED, (daily_range(), daily_return_pct())))


def _loaded_at(run_ts: str | Column | None) -> Column:
    if run_ts is None:
        return F.localtimestamp()
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp_ntz")
    return run_timestamp(run_ts)


def staged_bars(raw: DataFrame, run_ts: str | Column | None = None) -> DataFrame:
    """Keep valid bars and add ``daily_range``, ``daily_return_pct``, ``loaded_at``.

    Kept: non-null date, all four prices non-null and > 0, volume non-null and
    >= 0, ``high >= low``. Zero volume, an open or close outside
    ``[low, high]``, a NULL symbol and repeated rows are kept. ``loaded_at``
    is the run timestamp (one value per run, not the read time).
    """
    return raw.select(*RAW_COLUMNS).filter(clean_bar_condition()).select(
        *RAW_COLUMNS,
        daily_range().alias("daily_range"),
        daily_return_pct().alias("daily_return_pct"),
        _loaded_at(run_ts).alias("loaded_at"),
    )


def rejected_bars(raw: DataFrame) -> DataFrame:
    """The raw rows staging drops, unchanged, repeats kept.

    Exactly the complement of ``staged_bars``: a row is rejected when the
    cleaning condition is false *or NULL*.
    """
    return raw.select(*RAW_COLUMNS).filter(~F.coalesce(clean_bar_condition(), F.lit(False)))


def staged_columns() -> list[str]:
    return list(STAGED_COLUMNS)


# The staging rule as a view over the published raw table, so the view always
# reflects the latest load. ``{raw}`` is the raw table's qualified name and
# ``{run_ts}`` the run timestamp. Same rule and columns as ``staged_bars``.
STAGING_VIEW_SQL = """
SELECT symbol, date, open, high, low, close, volume,
       high - low AS daily_range,
       try_divide(close - open, nullif(open, 0D)) * 100D AS daily_return_pct,
       CAST('{run_ts}' AS TIMESTAMP_NTZ) AS loaded_at
FROM {raw}
WHERE date IS NOT NULL
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND volume >= 0
  AND high >= low
"""


# Expected-result SQL fragment (DuckDB): CTE ``staged`` over a CTE ``raw`` of raw
# bars and a one-row CTE ``run`` holding ``run_ts``.
STAGED_CTE = """
staged AS (
    SELECT symbol, date, open, high, low, close, volume,
           high - low AS daily_range,
           (close - open) / open * 100 AS daily_return_pct,
           (SELECT run_ts FROM run) AS loaded_at
    FROM raw
    WHERE date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
      AND volume >= 0 AND high >= low
)
"""

# Expected-result SQL fragment: CTE ``rejected`` - the raw rows staging drops.
REJECTED_CTE = """
rejected AS (
    SELECT * FROM raw
    WHERE NOT coalesce(date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
                       AND volume >= 0 AND high >= low, false)
)
"""
