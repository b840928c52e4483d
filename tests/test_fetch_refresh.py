"""In-task retries of a quote fetch, and the transform job's order of steps."""

import datetime as dt

import pytest

from barlake.operators.quality import ChecksFailed, EmptyTableError
from barlake.plans import ingest as ing
from barlake.plans import refresh as rf
from barlake.plans.tables import Warehouse
from barlake.sources.fetch import fetch_bars, fetch_status, fetched_bars
from barlake.sources.landing import Landing
from tests.conftest import data_dir


def make_fetcher():
    """A made-up quote service for the test: answers depend on the symbol;
    'FLAKY' fails once, then answers."""
    tried = set()

    def fetch(symbol, period, interval):
        import pandas as pd

        frame = pd.DataFrame(
            {"Date": [pd.Timestamp("2025-11-20"), pd.Timestamp("2025-11-21 20:00")], "Open": [10.0, 11.0],
             "High": [12.0, 12.5], "Low": [9.0, 10.0], "Close": [11.0, 12.0], "Volume": [100, 200]}
        )
        if symbol == "FAIL":
            raise RuntimeError("service unavailable")
        if symbol == "EMPTY":
            return frame.iloc[0:0]
        if symbol == "NOCLOSE":
            return frame.drop(columns=["Close"])
        if symbol == "FLAKY" and symbol not in tried:
            tried.add(symbol)
            raise RuntimeError("timeout")
        return frame

    return fetch


def test_retry_isolation(spark):
    req = spark.createDataFrame([(1, s) for s in ["OK", "FAIL", "EMPTY", "NOCLOSE", "FLAKY"]], "batch_id bigint, symbol string")
    fetched = fetch_bars(req.coalesce(1), make_fetcher(), backoff=0.0).cache()
    status = {r.symbol: (r.attempts, r.status) for r in fetch_status(fetched).collect()}
    assert status == {"OK": (1, "loaded"), "FAIL": (2, "skipped"), "EMPTY": (1, "skipped"),
                      "NOCLOSE": (1, "skipped"), "FLAKY": (2, "loaded")}
    bars = fetched_bars(fetched).collect()
    assert sorted({r.symbol for r in bars}) == ["FLAKY", "OK"]
    assert {r.date for r in bars} == {dt.date(2025, 11, 20), dt.date(2025, 11, 21)}


def test_refresh_writes_everything_then_fails_on_checks(spark):
    landing = Landing(spark, data_dir("sf0.001"))
    run = landing.run()
    wh = Warehouse.fresh(spark, "refresh")
    ing.ingest_run(wh, landing, run.run_id)
    with pytest.raises(ChecksFailed) as failed:
        rf.refresh(wh, run.run_ts)
    report = {(r.table_name, r.check_name): r.passed for r in failed.value.report.collect()}
    assert report[("raw.stock_prices", "primary_key")] is False
    for layer, name in (rf.STAGING, rf.MOVING_AVERAGES, rf.RSI, rf.INDICATORS, rf.PRICE_SNAPSHOT, rf.SIGNAL_SNAPSHOT):
        assert wh.exists(layer, name)
    full = sorted(map(tuple, wh.read(*rf.RSI).collect()))
    rf.refresh(wh, run.run_ts, models=["rsi"])
    assert sorted(map(tuple, wh.read(*rf.RSI).collect())) == full


def test_refresh_stops_on_empty_raw(spark):
    wh = Warehouse.fresh(spark, "empty")
    landing = Landing(spark, data_dir("sf0.001"))
    ing.load_raw(wh, ing.run_bars(landing, 1).limit(0), allow_empty=True)
    with pytest.raises(EmptyTableError):
        rf.refresh(wh, "2026-03-02 18:00:00")
    assert not wh.exists(*rf.STAGING)


def test_refresh_run_equals_consecutive_refreshes(spark):
    from barlake.plans import jobs
    from tests.compare import assert_same_bag

    folder = data_dir("sf0.001")
    landing = Landing(spark, folder)
    step = Warehouse.fresh(spark, "steps")
    for r in landing.runs():
        jobs.run_refresh(step, landing, r)
    once = Warehouse.fresh(spark, "once")
    jobs.refresh_run(spark, folder, warehouse=once)
    for table in (rf.PRICE_SNAPSHOT, rf.SIGNAL_SNAPSHOT, rf.INDICATORS, rf.CHECKS):
        assert_same_bag([tuple(r) for r in step.read(*table).collect()], [tuple(r) for r in once.read(*table).collect()])
