"""Run-by-run streaming jobs survive a restart without losing or repeating runs."""

import os
import tempfile

from pyspark.sql import functions as F

from barlake.plans import ingest as ing
from barlake.plans import jobs
from barlake.plans.tables import Warehouse
from barlake.sources.landing import Landing
from barlake.streaming import jobs as sj
from tests.compare import assert_same_bag
from tests.conftest import data_dir


def _landing_copy(spark, runs):
    """A landing folder whose quote rows land as one file per run."""
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("load_runs", "symbol_batches", "fetch_attempts"):
        spark.read.parquet(f"{src}/{t}.parquet").coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    add_runs(spark, folder, runs)
    return folder


def add_runs(spark, folder, runs):
    q = spark.read.parquet(f"{data_dir('sf0.001')}/quote_landing.parquet")
    for r in runs:
        q.filter(F.col("run_id") == r).coalesce(1).write.parquet(f"{folder}/quote_landing-r{r}.parquet")


def test_streaming_ingest_restart(spark):
    folder = _landing_copy(spark, [1, 2, 3])
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse.fresh(spark, "stream")
    sj.streaming_ingest(spark, folder, warehouse=wh, state=state)
    add_runs(spark, folder, [4, 5, 6])
    out = sj.streaming_ingest(spark, folder, warehouse=wh, state=state)
    landing = Landing(spark, data_dir("sf0.001"))
    want = ing.run_bars(landing, 6)
    assert_same_bag([tuple(r) for r in out.collect()], [tuple(r) for r in want.collect()])
    done = spark.read.parquet(f"{state}/runs/done").select("run_id").collect()
    assert sorted(r[0] for r in done) == [1, 2, 3, 4, 5, 6]


def test_streaming_price_history_equals_batch(spark):
    folder = _landing_copy(spark, [1, 2])
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse.fresh(spark, "streamh")
    sj.streaming_price_history(spark, folder, warehouse=wh, state=state)
    add_runs(spark, folder, [3, 4, 5, 6])
    out = sj.streaming_price_history(spark, folder, warehouse=wh, state=state).drop("scd_id")
    want = jobs.price_history(spark, data_dir("sf0.001")).drop("scd_id")
    assert_same_bag([tuple(r) for r in out.collect()], [tuple(r) for r in want.collect()])
    assert os.path.isdir(state)


def test_incremental_indicators_equal_batch(spark):
    folder = _landing_copy(spark, [1, 2, 3, 4, 5, 6])
    out = sj.incremental_indicators(spark, folder)
    want = jobs.technical_indicators(spark, data_dir("sf0.001"))
    assert_same_bag([tuple(r) for r in out.collect()], [tuple(r) for r in want.collect()])


def test_streaming_ingest_one_file_per_batch(spark):
    """Each run's file in its own micro-batch: a run completes when the next
    run's rows arrive, the last one when the input is drained."""
    folder = _landing_copy(spark, [1, 2, 3, 4, 5, 6])
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = sj.streaming_ingest(spark, folder, state=state, files_per_trigger=1)
    want = ing.run_bars(Landing(spark, data_dir("sf0.001")), 6)
    assert_same_bag([tuple(r) for r in out.collect()], [tuple(r) for r in want.collect()])
    seen = spark.read.parquet(f"{state}/runs/seen").select("batch").distinct().count()
    assert seen == 6


def test_rows_that_land_late_reach_every_table(spark):
    """The newest run lands in two files, with a call after each."""
    folder = _landing_copy(spark, [1, 2])
    newest = spark.read.parquet(f"{data_dir('sf0.001')}/quote_landing.parquet").where("run_id = 3")
    source = data_dir("sf0.001")
    streams = {
        sj.streaming_ingest: ing.run_bars(Landing(spark, source), 3),
        sj.streaming_price_history: jobs.price_history(spark, source, run_id=3),
        sj.incremental_indicators: jobs.technical_indicators(spark, source, run_id=3),
    }
    kept = {f: (Warehouse.fresh(spark, "late"), tempfile.mkdtemp(prefix="run-", dir="/tmp")) for f in streams}
    for half in (0, 1):
        newest.where(F.col("batch_id") % 2 == half).coalesce(1).write.parquet(f"{folder}/quote_landing-r3-{half}.parquet")
        found = {f: f(spark, folder, warehouse=wh, state=state) for f, (wh, state) in kept.items()}
    for f, want in streams.items():
        assert_same_bag(*([tuple(r) for r in x.drop("scd_id").collect()] for x in (found[f], want)))
