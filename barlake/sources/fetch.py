"""Fetching bars from a quote service as a Spark job.

Requests (one row per requested ``batch_id, symbol``) are spread over tasks;
each task calls the user's ``fetcher(symbol, period, interval)`` - which
returns a pandas frame with ``Date`` (or ``index``), ``Open``, ``High``,
``Low``, ``Close`` and ``Volume`` - trying each symbol at most
``max_attempts`` times with doubling backoff. Only errors are retried; an
empty answer is final. A failed or empty symbol is reported and skipped;
the others continue, because the retry lives inside the task rather than in
Spark's task retry (which would rerun a whole partition).

The output holds both the bars and one status row per request (``kind`` =
'bar' or 'status'); ``fetched_bars`` and ``fetch_status`` split it.
"""

from __future__ import annotations

import sys
import time
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fetch runs on executors; ship this module by value so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = (
    "kind string, batch_id bigint, symbol string, attempts int, status string, message string, "
    "bar_ts timestamp_ntz, open double, high double, low double, close double, volume double"
)

FIELDS = ("Open", "High", "Low", "Close", "Volume")


def _frame_rows(frame: pd.DataFrame, batch_id, symbol, attempts) -> pd.DataFrame | None:
    f = frame.reset_index() if "Date" not in frame.columns and "index" not in frame.columns else frame
    date_col = "Date" if "Date" in f.columns else ("index" if "index" in f.columns else None)
    if date_col is None or any(c not in f.columns for c in FIELDS):
        return None
    out = pd.DataFrame(
        {
            "kind": "bar",
            "batch_id": batch_id,
            "symbol": symbol,
            "attempts": attempts,
            "status": None,
            "message": None,
            "bar_ts": pd.to_datetime(f[date_col]).dt.tz_localize(None),
            **{c.lower(): pd.to_numeric(f[c], errors="coerce").astype("float64") for c in FIELDS},
        }
    )
    return out


def _status(batch_id, symbol, attempts, status, message=None) -> pd.DataFrame:
    return pd.DataFrame(
        [{"kind": "status", "batch_id": batch_id, "symbol": symbol, "attempts": attempts, "status": status,
          "message": message, "bar_ts": pd.NaT, "open": None, "high": None, "low": None, "close": None,
          "volume": None}]
    )


def fetch_bars(
    requests: DataFrame,
    fetcher: Callable[[str, str, str], pd.DataFrame],
    period: str = "180d",
    interval: str = "1d",
    max_attempts: int = 2,
    backoff: float = 2.0,
) -> DataFrame:
    """Fetch every request's frame inside executor tasks, with retries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for batch_id, symbol in zip(pdf["batch_id"], pdf["symbol"]):
                wait = backoff
                for attempt in range(1, max_attempts + 1):
                    try:
                        frame = fetcher(symbol, period, interval)
                    except Exception as err:
                        if attempt == max_attempts:
                            yield _status(batch_id, symbol, attempt, "skipped", f"error: {err}")
                        else:
                            time.sleep(wait)
                            wait *= 2
                        continue
                    if frame is None or len(frame) == 0:
                        yield _status(batch_id, symbol, attempt, "skipped", "empty")
                        break
                    rows = _frame_rows(frame, batch_id, symbol, attempt)
                    if rows is None:
                        yield _status(batch_id, symbol, attempt, "skipped", "frame lacks bar fields")
                        break
                    yield rows
                    yield _status(batch_id, symbol, attempt, "loaded")
                    break

    return requests.select("batch_id", "symbol").mapInPandas(run, FETCH_SCHEMA)


def fetched_bars(fetched: DataFrame) -> DataFrame:
    """Bars of the loaded requests in the raw table's columns (NaN as NULL)."""
    from barlake.functions.bars import nan_to_null

    return fetched.filter(F.col("kind") == "bar").select(
        "symbol",
        F.to_date("bar_ts").alias("date"),
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        "volume",
    )


def fetch_status(fetched: DataFrame) -> DataFrame:
    """One row per request: ``batch_id, symbol, attempts, status, message``."""
    return fetched.filter(F.col("kind") == "status").select("batch_id", "symbol", "attempts", "status", "message")
