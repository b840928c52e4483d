"""Type-2 history transitions on a hand-built three-run example."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators.history import history_changes
from barlake.operators.staging import staged_bars
from barlake.plans import refresh as rf
from barlake.plans.tables import Warehouse
from barlake.schemas import RAW_BARS

T1, T2, T3 = "2025-11-24 18:30:00", "2025-11-25 18:30:00", "2025-11-26 18:30:00"
DAY = dt.date(2025, 11, 20)


def bar(sym, close, open_=None, volume=100.0):
    o = close if open_ is None else open_
    return (sym, DAY, o, close + 1, close - 1, close, volume)


RUNS = {
    T1: [bar("A", 195.0), bar("B", 50.0), bar("C", 20.0), bar("D", 30.0), bar("F", 60.0)],
    T2: [bar("A", 195.0), bar("B", 50.0, open_=49.0), bar("E", 40.0), bar("F", 61.0)],
    T3: [bar("A", 195.5), bar("B", 50.0, open_=49.0), bar("D", 30.0), bar("E", 40.0), bar("F", 60.0)],
}


def merged(spark, runs=RUNS):
    wh = Warehouse.fresh(spark, "hist")
    table = rf.price_history_table(wh)
    for ts, rows in runs.items():
        staged = staged_bars(spark.createDataFrame(rows, RAW_BARS), ts)
        table.merge(rf.price_history_source(staged), ts)
    return wh, table


def versions(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.symbol, []).append((str(r.valid_from), None if r.valid_to is None else str(r.valid_to)))
    return {k: sorted(v) for k, v in out.items()}


def test_transitions(spark):
    wh, table = merged(spark)
    h = table.read()
    v = versions(h)
    t1, t2, t3 = (dt.datetime.fromisoformat(t).isoformat(sep=" ") for t in (T1, T2, T3))
    assert v["A"] == [(t1, t3), (t3, None)]
    assert v["B"] == [(t1, None)]
    assert v["C"] == [(t1, t2)]
    assert v["D"] == [(t1, t2), (t3, None)]
    assert v["E"] == [(t2, None)]
    assert v["F"] == [(t1, t2), (t2, t3), (t3, None)]
    assert h.count() == 10 and h.filter(F.col("valid_to").isNull()).count() == 5
    # B keeps its original open: open is not tracked
    assert h.filter("symbol = 'B'").first().open == 50.0
    assert h.select("scd_id").distinct().count() == 10
    closed = h.filter("symbol = 'A' AND valid_to IS NOT NULL").first()
    assert (closed.valid_to.date() - closed.valid_from.date()).days == 2


def test_changes_and_idempotent_remerge(spark):
    wh, table = merged(spark)
    before = sorted(tuple(r) for r in table.read().collect())
    ch = {(str(r.t), r.symbol): r.change for r in history_changes(table.read()).collect()}
    assert ch[(T1, "A")] == "insert" and ch[(T3, "A")] == "update"
    assert ch[(T2, "C")] == "delete" and ch[(T3, "D")] == "insert" and ch[(T2, "F")] == "update"
    assert (T2, "B") not in ch
    staged = staged_bars(spark.createDataFrame(RUNS[T3], RAW_BARS), T3)
    table.merge(rf.price_history_source(staged), T3)
    after = sorted(tuple(r) for r in table.read().collect())
    assert before == after


def test_archive_and_purge_partition_history(spark):
    wh, table = merged(spark)
    hist = table.read()
    cutoff = F.expr("timestampadd(YEAR, -1, CAST('2026-11-26 00:00:00' AS TIMESTAMP_NTZ))")
    archived = hist.filter(F.col("valid_to") < cutoff)
    assert archived.count() == 3
    kept = table.rewrite_closed(F.col("valid_to") >= cutoff)
    assert kept.count() == 7
    assert kept.filter(F.col("valid_to").isNull()).count() == 5


def test_stopped_merge_leaves_previous_history(spark):
    wh, table = merged(spark, {T1: RUNS[T1], T2: RUNS[T2]})
    before = sorted(tuple(r) for r in table.read().collect())
    staged = staged_bars(spark.createDataFrame(RUNS[T3], RAW_BARS), T3)
    # made-up failure for the test: a source whose evaluation raises midway
    failing = rf.price_history_source(staged).withColumn(
        "close", F.when(F.col("symbol") == "F", F.raise_error(F.lit("stop"))).otherwise(F.col("close"))
    )
    with pytest.raises(Exception):
        table.merge(failing, T3)
    assert sorted(tuple(r) for r in table.read().collect()) == before
    table.merge(rf.price_history_source(staged), T3)
    assert table.read().count() == 10


def test_signal_history_closes_neutral_rows(spark):
    wh = Warehouse.fresh(spark, "sig")
    table = rf.signal_history_table(wh)
    rows = {T1: [("X", DAY, 10.0, 1.0, 75.0, "Overbought")], T2: [("X", DAY, 10.0, 1.0, 80.0, "Overbought")], T3: []}
    schema = "symbol string, date date, close double, price_change double, rsi_14 double, rsi_signal string"
    for ts, r in rows.items():
        table.merge(spark.createDataFrame(r, schema), ts)
    v = versions(table.read())["X"]
    assert len(v) == 2 and all(to is not None for _, to in v)


def test_compaction_keeps_every_version(spark):
    wh, table = merged(spark)
    before = sorted(tuple(r) for r in table.read().collect())
    assert len(table.state().merges) == 3
    table.compact()
    assert len(table.state().merges) == 1
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_signal_changes_over_three_runs(spark):
    wh = Warehouse.fresh(spark, "sigc")
    table = rf.signal_history_table(wh)
    schema = "symbol string, date date, close double, price_change double, rsi_14 double, rsi_signal string"
    rows = {T1: [("X", DAY, 10.0, 1.0, 75.0, "Overbought")], T2: [("X", DAY, 10.0, 1.0, 80.0, "Overbought")], T3: []}
    for ts, r in rows.items():
        table.merge(spark.createDataFrame(r, schema), ts)
    ch = {str(r.t): r for r in history_changes(table.read(), values=("rsi_14", "rsi_signal")).collect()}
    assert (ch[T1].change, ch[T1].old_rsi_14, ch[T1].new_rsi_14) == ("insert", None, 75.0)
    assert (ch[T2].change, ch[T2].old_rsi_14, ch[T2].new_rsi_14) == ("update", 75.0, 80.0)
    assert (ch[T3].change, ch[T3].old_rsi_14, ch[T3].new_rsi_signal) == ("delete", 80.0, None)
    closes = {(str(r.t), r.symbol): (r.old_close, r.new_close) for r in history_changes(merged(spark)[1].read()).collect()}
    assert closes[(T3, "A")] == (195.0, 195.5) and closes[(T2, "C")] == (20.0, None)


def test_bucketed_merges_equal_plain_and_skip_open_shuffle(spark):
    _, plain = merged(spark)
    wh = Warehouse.fresh(spark, "bucketed")
    table = rf.price_history_table(wh, buckets=8)
    for ts, rows in RUNS.items():
        staged = staged_bars(spark.createDataFrame(rows, RAW_BARS), ts)
        table.merge(rf.price_history_source(staged), ts)
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, plain.read().collect()))
    from barlake.operators.history import match_columns, merge_versions

    st = table.state()
    opened = table.open_versions(st)
    src = rf.price_history_source(staged_bars(spark.createDataFrame(RUNS[T3], RAW_BARS), T3), matched=True)
    assert set(match_columns(["symbol", "date"])) <= set(src.columns)
    plan = merge_versions(opened, src, T3, ["symbol", "date"], ["close"], match_on=match_columns(["symbol", "date"]))
    text = plan._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "Bucketed: true" in line]
    assert scan, text
    assert text.count("Exchange hashpartitioning") == 1, text


def test_bars_of_many_runs_are_dealt_out_once(spark):
    """The versions of all runs need one shuffle by key; each bar then travels to its symbol once."""
    import re

    from barlake.operators.history import rebuild_versions
    from barlake.operators.indicators import indicator_compact
    from barlake.operators.signals import signal_source
    from barlake.schemas import HISTORY_KEY, PRICE_HISTORY_TRACKED

    ts = "2025-01-02 18:00:00"
    bars = staged_bars(spark.createDataFrame(RUNS[T3], RAW_BARS), ts).crossJoin(spark.range(1, 3).withColumnRenamed("id", "run_id"))
    runs = spark.createDataFrame([(1, ts, 1), (2, ts, 2)], "run_id long, run_ts string, ordinal int")
    prices = rebuild_versions(rf.price_history_source(bars, by=("run_id",)), runs, HISTORY_KEY, PRICE_HISTORY_TRACKED)
    signals = signal_source(indicator_compact(bars, by=("run_id",)), by=("run_id",))
    for frame, most in ((prices, 1), (signals, 2)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == most, plan
