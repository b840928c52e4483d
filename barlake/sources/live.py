"""Live fetch of a run's requested items from a quote service.

Every item is called in a task, at most twice, and its answer becomes one row
that holds both its outcome and its bars. That row is stored before anything
reads it, so reading bars and outcomes never calls the service again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICES = ("open", "high", "low", "close", "adj_close")
BAR = pa.struct([("bar_ts", pa.timestamp("us")), *((c, pa.float64()) for c in PRICES), ("volume", pa.int64())])
ANSWER = pa.schema([
    ("batch_id", pa.int64()), ("position", pa.int32()), ("symbol", pa.string()), ("attempts", pa.int32()),
    ("outcome", pa.string()), ("message", pa.string()), ("finished_at", pa.timestamp("us")), ("bars", pa.list_(BAR)),
])
ANSWER_COLUMNS = (
    "batch_id long, position int, symbol string, attempts int, outcome string, message string, finished_at timestamp_ntz, "
    "bars array<struct<bar_ts timestamp_ntz, open double, high double, low double, close double, adj_close double, volume long>>"
)
#: Calls per item: a failed one is repeated once.
CALLS = 2


class QuoteError(RuntimeError):
    """A failed call, with the service's text."""


def fetch_items(
    requests: DataFrame, service: Callable[[dict, int], list[dict]], folder: str, wait: float = 2.0
) -> DataFrame:
    """Call ``service(request, call)`` for every row of ``requests`` and store the answers in ``folder``.

    ``requests`` has ``batch_id``, ``position`` and ``symbol``; further columns
    are passed on. The service returns the item's bars, none if it has none, or
    raises. A failed call is repeated once after ``wait`` seconds; no failure
    stops other items.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                request = batch.slice(k, 1).to_pylist()[0]
                answer = {c: request[c] for c in ("batch_id", "position", "symbol")}
                for call in range(1, CALLS + 1):
                    answer["attempts"] = call
                    try:
                        bars = service(request, call)
                    except Exception as failed:
                        answer |= {"outcome": "error", "message": str(failed) if failed.args[:1] != (None,) else None, "bars": []}
                        if call < CALLS:
                            time.sleep(wait)
                        continue
                    answer |= {"outcome": "ok" if bars else "empty", "message": None, "bars": bars}
                    break
                answer["finished_at"] = datetime.now(timezone.utc).replace(tzinfo=None)
                yield pa.RecordBatch.from_pylist([answer], ANSWER)

    spread = requests.repartition("batch_id", "position")
    spread.mapInArrow(fetch, ANSWER_COLUMNS).write.parquet(folder)
    return requests.sparkSession.read.schema(ANSWER_COLUMNS).parquet(folder)


def landing_rows(answers: DataFrame, run_id: int) -> DataFrame:
    """The received bars as landing rows."""
    rows = answers.select("batch_id", F.lit(run_id).cast("long").alias("run_id"), "symbol", F.col("attempts").alias("attempt"), F.inline("bars"))
    return rows.select("batch_id", "run_id", "symbol", "attempt", "bar_ts", "open", "high", "low", "close", "volume", "adj_close")


def item_status(answers: DataFrame) -> DataFrame:
    """How each item's fetch went."""
    status = F.when(F.col("outcome") == "ok", "loaded").otherwise("skipped").alias("status")
    return answers.select(
        "batch_id", "position", "symbol", "attempts", "outcome", status, F.size("bars").cast("long").alias("bars"), "message", "finished_at"
    )
