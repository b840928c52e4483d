"""What the quote service answered per request: retries, skips, failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sources.quotes import ok_requests

LOADED = "loaded"
SKIPPED = "skipped"


def request_status(attempts: DataFrame, landing: DataFrame) -> DataFrame:
    """Per requested ``(batch_id, symbol)``: the number of tries, whether it
    loaded or was skipped, and how many bars its ok attempts landed.

    ``attempts`` holds one run's attempts (at most two per request: only an
    error is retried, an empty answer is not). A skipped request never stops
    the others. Symbols compare exactly, case included.
    """
    pairs = attempts.groupBy("batch_id", "symbol").agg(
        F.max("attempt").cast("int").alias("attempts"),
        F.max((F.col("outcome") == F.lit("ok")).cast("int")).alias("_ok"),
    )
    ok = ok_requests(attempts)
    bars = (
        landing.join(ok, ["batch_id", "symbol", "attempt"], "left_semi")
        .groupBy("batch_id", "symbol")
        .agg(F.count(F.lit(1)).alias("bars"))
    )
    return pairs.join(bars, ["batch_id", "symbol"], "left").select(
        "batch_id",
        "symbol",
        "attempts",
        F.when(F.col("_ok") == 1, F.lit(LOADED)).otherwise(F.lit(SKIPPED)).alias("status"),
        F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
    )


def fetch_failures(attempts: DataFrame) -> DataFrame:
    """Requests of a run that ended without data, with the service's last
    answer: the outcome and message of the highest attempt (then the latest
    response). Messages are returned whole."""
    last = F.max_by(F.struct("outcome", "message"), F.struct("attempt", "responded_at"))
    return (
        attempts.groupBy("batch_id", "symbol")
        .agg(
            F.max("attempt").cast("int").alias("attempts"),
            F.max((F.col("outcome") == F.lit("ok")).cast("int")).alias("_ok"),
            last.alias("_last"),
        )
        .filter(F.col("_ok") == 0)
        .select(
            "batch_id",
            "symbol",
            "attempts",
            F.col("_last.outcome").alias("last_outcome"),
            F.col("_last.message").alias("last_message"),
        )
    )
