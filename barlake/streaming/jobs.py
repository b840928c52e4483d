"""Streaming versions of the ingest, the price history and the indicators.

The landing table is read as a file stream; the other landing tables are
read whole. After each complete run: the raw table is replaced
(``streaming_ingest``), the run is merged into the price history
(``streaming_price_history``), or the indicator table is brought up to date
(``incremental_indicators``), recomputing only symbols whose staged bars
changed since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.indicators import technical_indicators
from barlake.operators.staging import staged_bars
from barlake.plans import ingest as ing
from barlake.plans import refresh as rf
from barlake.plans.tables import Warehouse
from barlake.schemas import INDICATOR_COLUMNS, STAGED_COLUMNS
from barlake.session import new_workspace
from barlake.sources.landing import Landing
from barlake.sources.quotes import delivered_frames, raw_bars
from barlake.streaming.runs import RunCompletion, run_stream


def _landing_schema(landing: Landing):
    return landing.spark.read.parquet(landing_stream_path(landing.folder)).schema


def _run_raw(landing: Landing, run_id: int, rows: DataFrame) -> DataFrame:
    return raw_bars(delivered_frames(rows, landing.attempts_of_run(run_id)))


def landing_stream_path(folder: str) -> str:
    """The landing files of a folder as a file-stream path: every
    ``quote_landing*.parquet`` file, so each new landed file is picked up."""
    return f"{folder.rstrip('/')}/quote_landing*.parquet"


def _drive(spark: SparkSession, source_dir: str, process, state: str | None,
           files_per_trigger: int | None = None, restart=None) -> None:
    landing = Landing(spark, source_dir)
    state = state or new_workspace(spark, "stream")
    handler = RunCompletion(spark, f"{state}/runs", process, restart)
    run_stream(spark, landing_stream_path(landing.folder), _landing_schema(landing), handler,
               f"{state}/checkpoint", max_files_per_trigger=files_per_trigger)


def streaming_ingest(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                     state: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Replace the raw table once per completed run; returns the final table."""
    landing = Landing(spark, source_dir)
    wh = warehouse or Warehouse.fresh(spark)

    def process(run_id: int, rows: DataFrame) -> None:
        ing.load_raw(wh, _run_raw(landing, run_id, rows), allow_empty=True)

    _drive(spark, source_dir, process, state, files_per_trigger)
    return wh.read(ing.RAW_LAYER, ing.RAW_TABLE)


def streaming_price_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                            state: str | None = None) -> DataFrame:
    """Merge each completed run into the price history at its run time."""
    landing = Landing(spark, source_dir)
    wh = warehouse or Warehouse.fresh(spark)
    table = rf.price_history_table(wh, rf.history_buckets(wh))

    def process(run_id: int, rows: DataFrame) -> None:
        run = landing.run(run_id)
        staged = staged_bars(_run_raw(landing, run_id, rows), run.run_ts)
        table.merge(rf.price_history_source(staged, matched=bool(table.buckets)), run.run_ts)

    _drive(spark, source_dir, process, state, restart=table.drop)
    return table.read()


FINGERPRINTS = ("work", "indicator_fingerprints")


def symbol_fingerprints(staged: DataFrame) -> DataFrame:
    """Per symbol, an order-independent fingerprint of its bag of staged bars
    (row count and the sum of 64-bit row hashes)."""
    h = F.xxhash64(*[c for c in STAGED_COLUMNS if c != "loaded_at"])
    return staged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")
    )


def update_indicators(wh: Warehouse, staged: DataFrame, run_ts: str) -> DataFrame:
    """Publish the indicator table for a new run, reusing the previous rows of
    symbols whose staged bars did not change (only ``created_at`` moves)."""
    fp = symbol_fingerprints(staged)
    fp_path = wh.write_files(fp, *FINGERPRINTS)
    fp = wh.spark.read.parquet(fp_path)
    if wh.exists(*rf.INDICATORS) and wh.exists(*FINGERPRINTS):
        old_fp = wh.read(*FINGERPRINTS)
        same = fp.join(old_fp, ["symbol", "n", "h"], "left_semi").select("symbol")
        reused = (
            wh.read(*rf.INDICATORS)
            .join(same, "symbol", "left_semi")
            .withColumn("created_at", F.lit(run_ts).cast("timestamp_ntz"))
        )
        changed = staged.join(same, "symbol", "left_anti")
        table = reused.unionByName(technical_indicators(changed, run_ts))
    else:
        table = technical_indicators(staged, run_ts)
    out = wh.publish(table.select(*INDICATOR_COLUMNS), *rf.INDICATORS)
    wh.point_table(*FINGERPRINTS, fp_path)
    return out


def incremental_indicators(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                           state: str | None = None) -> DataFrame:
    """Keep the indicator table current run by run from the landing stream."""
    landing = Landing(spark, source_dir)
    wh = warehouse or Warehouse.fresh(spark)

    def process(run_id: int, rows: DataFrame) -> None:
        run = landing.run(run_id)
        staged = staged_bars(_run_raw(landing, run_id, rows), run.run_ts)
        update_indicators(wh, staged, run.run_ts)

    _drive(spark, source_dir, process, state)
    return wh.read(*rf.INDICATORS)
