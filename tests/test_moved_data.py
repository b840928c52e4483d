"""Rows stay where they are as long as a job doesn't need them elsewhere."""

import datetime as dt
import os

from barlake.plans import ingest
from barlake.plans import refresh as rf
from barlake.plans.tables import Warehouse
from barlake.schemas import INDICATOR_COLUMNS, RAW_BARS
from barlake.sources.quotes import delivered_frames
from barlake.streaming.runs import RunCompletion

DAY = dt.date(2026, 3, 2)


def bars(spark, days, close=2.0):
    return spark.createDataFrame([("AB", DAY + dt.timedelta(k), 1.0, 3.0, 1.0, close, 5.0) for k in range(days)], RAW_BARS)


def test_landed_rows_stay_in_place_however_many_attempts(spark):
    landed = spark.createDataFrame(
        [(1, "A", 1, 1.0), (1, "A", 1, 2.0), (1, "B", 1, 3.0), (1, "B", 2, 4.0), (2, "C", 1, 5.0)],
        "batch_id long, symbol string, attempt int, close double",
    )
    attempts = spark.createDataFrame(
        [(1, "A", 1, "ok"), (1, "A", 1, "ok"), (1, "B", 1, "error"), (1, "B", 2, "ok")],
        "batch_id long, symbol string, attempt int, outcome string",
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = delivered_frames(landed, attempts)
        assert sorted(r.close for r in found.collect()) == [1.0, 2.0, 4.0]
        plan = found._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line]
        assert "BroadcastHashJoin" in joins[0], plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_indicator_tables_share_one_set_of_files(spark):
    wh = Warehouse.fresh(spark, "shared")
    ingest.load_raw(wh, bars(spark, 3))
    rf.refresh(wh, "2026-03-05 18:00:00", models=["moving_averages", "rsi", "technical_indicators"])
    assert wh.read(*rf.INDICATORS).columns == INDICATOR_COLUMNS
    assert [wh.read(*t).count() for t in (rf.INDICATORS, rf.MOVING_AVERAGES, rf.RSI)] == [3, 3, 3]
    assert not os.path.exists(f"{wh.root}/work/indicator_rows")


def test_a_merge_without_rows_closes_every_version(spark):
    table = rf.price_history_table(Warehouse.fresh(spark, "closing"))
    source = bars(spark, 2).selectExpr("*", "timestamp_ntz'2026-03-05 18:00:00' AS loaded_at")
    first = {r.date: r for r in table.merge(source, "2026-03-05 18:00:00").collect()}
    table.merge(source.limit(0), "2026-03-06 18:00:00")
    assert {r.date: r.scd_id for r in table.read().collect()} == {d: r.scd_id for d, r in first.items()}
    assert all(r.valid_to == dt.datetime(2026, 3, 6, 18) and r.daily_range == 2.0 for r in table.read().collect())


def test_landed_batches_are_stored_without_caching_them(spark, tmp_path, monkeypatch):
    batch = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A")], "run_id long, symbol string")
    cached, done = [], {}
    monkeypatch.setattr(type(batch), "persist", lambda frame, *level: cached.append(frame) or frame)
    handler = RunCompletion(spark, str(tmp_path), lambda run, rows: done.update({run: rows.count()}))
    handler(batch, 0)
    handler.finish()
    assert done == {1: 2, 2: 1} and not cached
