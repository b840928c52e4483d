"""Market jobs against plain Python on the same bars."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from barlake.plans import ingest, jobs, market
from barlake.plans.tables import Warehouse
from barlake.schemas import RAW_COLUMNS
from barlake.sources.landing import Landing
from tests.conftest import data_dir
from tests.test_many_runs import near


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


def test_daily_summary(spark, folder):
    bars = defaultdict(list)
    for r in jobs.technical_indicators(spark, folder).where("symbol != '^QMX'").collect():
        order = (r.close, r.open, r.high, r.low, -1 if r.volume is None else r.volume)
        bars[r.date, r.symbol].append((order, r))
    days = defaultdict(list)
    for (date, _), rows in bars.items():
        top = max(order for order, _ in rows)
        days[date].append([r for order, r in rows if order == top])
    got = {r.date: r for r in market.daily_summary(spark, folder).collect()}
    assert got.keys() == days.keys()
    for date, symbols in days.items():
        r, returns = got[date], [rows[0].daily_return_pct for rows in symbols]
        assert (r.symbols, r.gainers, r.losers) == (len(returns), sum(x > 0 for x in returns), sum(x < 0 for x in returns))
        assert near(r.mean_return_pct, sum(returns) / len(returns))
        assert near(r.total_volume, sum(rows[0].volume or 0.0 for rows in symbols))
        for count, column, label in (
            (r.overbought, "rsi_signal", "Overbought"), (r.oversold, "rsi_signal", "Oversold"),
            (r.bullish, "trend_signal", "Bullish"), (r.bearish, "trend_signal", "Bearish"), (r.high_volume, "volume_signal", "High Volume"),
        ):  # copies of one bar can differ in their labels; the last of them counts
            held = [[x[column] == label for x in rows] for rows in symbols]
            assert sum(map(all, held)) <= count <= sum(map(any, held))


def test_carried_bars_complete_the_raw_table(spark, folder):
    landing, wh = Landing(spark, folder), Warehouse.fresh(spark)
    runs = landing.runs()
    bars = {r.run_id: [tuple(x) for x in ingest.run_bars(landing, r.run_id).select(*RAW_COLUMNS).collect()] for r in runs}
    want = Counter()
    for r in runs:
        asked = {x.symbol for x in jobs.symbol_universe(spark, folder, r.run_id).collect()}
        since = dt.date.fromisoformat(r.run_date) - dt.timedelta(r.period_days)
        for symbol in asked - {b[0] for b in bars[r.run_id]}:
            held = [e for e in bars if e < r.run_id and any(b[0] == symbol for b in bars[e])]
            want.update((r.run_id, e, *b) for e in held[-1:] for b in bars[e] if b[0] == symbol and b[1] and b[1] > since)
    got = [tuple(r) for r in market.carry_skipped_symbols(spark, folder, warehouse=wh).collect()]
    last = runs[-1].run_id
    assert Counter(map(repr, got)) == Counter({repr(k): n for k, n in want.items()})
    raw = wh.read(ingest.RAW_LAYER, ingest.RAW_TABLE).count()
    assert raw == len(bars[last]) + sum(r[0] == last for r in got)


def test_change_causes(spark, folder):
    landing, known, keys, before = Landing(spark, folder), {}, set(), set()
    want = Counter()
    for r in landing.runs():
        now = {(x.symbol, x.date) for x in jobs.staged_bars(spark, folder, r.run_id).select("symbol", "date").distinct().collect()}
        raw = {(x.symbol, x.date) for x in ingest.run_bars(landing, r.run_id).select("symbol", "date").distinct().collect()}
        since = dt.date.fromisoformat(r.run_date) - dt.timedelta(r.period_days)
        for key in now - before:
            newest = known.get(key[0])
            cause = "new_symbol" if newest is None else "returned" if key in keys else "new_day" if key[1] > newest else "late"
            want[r.run_id, "insert", cause] += 1
        for key in before - now:
            missing = key[0] not in {s for s, _ in raw}
            cause = "aged_out" if key[1] <= since else "symbol_missing" if missing else "rejected" if key in raw else "undelivered"
            want[r.run_id, "delete", cause] += 1
        for symbol, date in now:
            known[symbol] = max(known.get(symbol, date), date)
        keys |= now
        before = now
    found = market.change_causes(spark, folder).collect()
    assert {(r.run_id, r.change, r.cause): r.changes for r in found if r.change != "update"} == dict(want)
    updates = jobs.bar_changes(spark, folder).where("change = 'update'").count()
    assert sum(r.changes for r in found if r.change == "update") == updates


def test_split_adjusted(spark):
    # made-up bars: A splits 2:1 in run 2 and 3:1 in run 3, B is only corrected, C comes back without shared days
    def bar(run, symbol, day, close):
        return (run, symbol, dt.date(2024, 1, day), close, close, close, close, 60.0)

    rows = [bar(1, "A", d, 60.0) for d in (1, 2, 3)] + [bar(2, "A", d, 30.0) for d in (2, 3, 4)] + [bar(3, "A", d, 10.0) for d in (4, 5)]
    rows += [bar(1, "B", 1, 10.0), bar(1, "B", 2, 10.0), bar(2, "B", 2, 11.0), bar(1, "C", 1, 8.0), bar(3, "C", 2, 2.0)]
    bars = spark.createDataFrame(rows, "run_id long, symbol string, date date, open double, high double, low double, close double, volume double")
    wh = Warehouse.fresh(spark)
    got = {(r.symbol, r.date.day): (r.close, r.volume, r.run_id, r.split_factor) for r in market.split_adjusted(wh, bars).collect()}
    assert got == {
        ("A", 1): (10.0, 360.0, 1, 6.0), ("A", 2): (10.0, 180.0, 2, 3.0), ("A", 3): (10.0, 180.0, 2, 3.0),
        ("A", 4): (10.0, 60.0, 3, 1.0), ("A", 5): (10.0, 60.0, 3, 1.0),
        ("B", 1): (10.0, 60.0, 1, 1.0), ("B", 2): (11.0, 60.0, 2, 1.0), ("C", 1): (8.0, 60.0, 1, 1.0), ("C", 2): (2.0, 60.0, 3, 1.0),
    }
    assert {(r.symbol, r.run_id, r.factor) for r in wh.read(*market.SPLITS).collect()} == {("A", 2, 2.0), ("A", 3, 3.0)}
    assert market.split_adjusted(wh, bars.limit(0)).count() == 0
