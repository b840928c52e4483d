"""Newest rows, episodes and the true EMA against brute-force computations."""

import datetime as dt
import random

from barlake.operators import signals, studies
from barlake.operators.indicators import indicator_compact, technical_indicators
from barlake.operators.staging import staged_bars
from barlake.schemas import RAW_BARS

TS = "2026-01-05 18:30:00"


def staged(spark, repeats=250):
    rnd = random.Random(3)
    rows = []
    base = dt.date(2025, 3, 3)
    for d in range(40):
        c = 20 + rnd.randint(-12, 12) / 4
        rows += [("HOT", base + dt.timedelta(days=d), c, c + 1, c - 1, c, 500.0)] * (repeats if d % 4 == 0 else 1)
        c2 = 30 + rnd.randint(-12, 12) / 4
        rows.append(("ONE", base + dt.timedelta(days=d), c2, c2 + 1, c2 - 1, c2, 10.0))
    return staged_bars(spark.createDataFrame(rows, RAW_BARS), TS)


def test_newest_rows_match_position_order(spark):
    s = staged(spark, repeats=450)
    compact = signals.labelled(indicator_compact(s))
    got = signals.newest_rows(compact, 470, ["symbol", "date", "sma_7"]).toPandas()
    full = technical_indicators(s, TS).toPandas()
    for sym in ("HOT", "ONE"):
        g = got[got.symbol == sym].sort_values("rank")
        n = min(470, (full.symbol == sym).sum())
        assert list(g["rank"]) == list(range(1, n + 1))
        assert (g.date.diff().dropna() <= dt.timedelta(0)).all()


def test_latest_per_symbol_is_last_row(spark):
    s = staged(spark)
    compact = signals.labelled(indicator_compact(s))
    last = {r.symbol: r for r in signals.latest_per_symbol(compact, ["symbol", "date", "sma_20"]).collect()}
    assert last["ONE"].date == dt.date(2025, 3, 3) + dt.timedelta(days=39)


def test_true_ema_recursion(spark):
    s = staged(spark, repeats=5)
    got = studies.true_ema_macd(s).toPandas()
    pdf = s.toPandas().sort_values(["symbol", "date", "close", "open", "high", "low", "volume"])
    for sym, g in pdf.groupby("symbol"):
        e12 = e26 = None
        want = []
        for c in g.close:
            e12 = c if e12 is None else 2 / 13 * c + (1 - 2 / 13) * e12
            e26 = c if e26 is None else 2 / 27 * c + (1 - 2 / 27) * e26
            want.append((round(e12, 9), round(e26, 9)))
        mine = got[got.symbol == sym]
        have = sorted(zip(mine.true_ema_12.round(9), mine.true_ema_26.round(9)))
        assert have == sorted(want)


def test_episodes_count_every_row(spark):
    s = staged(spark)
    eps = signals.episodes(indicator_compact(s, signals.add_episode_windows)).toPandas()
    ti = technical_indicators(s, TS).toPandas()
    extreme = ti[ti.rsi_signal.isin(["Overbought", "Oversold"])].groupby("symbol").size()
    assert eps.groupby("symbol").bars.sum().to_dict() == extreme.to_dict()


def test_sorted_table_order_and_rows(spark):
    from barlake.plans import jobs
    from tests.compare import assert_same_bag
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    rows = jobs.sort_symbol_date(spark, folder).collect()
    keys = [(r.symbol, r.date, r.close, r.open, r.high, r.low, r.volume) for r in rows]
    assert keys == sorted(keys)
    assert_same_bag([tuple(r) for r in rows], [tuple(r) for r in jobs.technical_indicators(spark, folder).collect()])


def test_chart_overlays_agree_with_separate_studies(spark):
    from tests.compare import assert_same_bag

    s = staged(spark, repeats=450)
    ov = studies.chart_overlays(s)
    bb = studies.bollinger_bands(s).select("symbol", "date", "close", "bb_middle", "bb_upper", "bb_lower")
    vw = studies.vwap(s).select("symbol", "date", "close", "vwap_20")
    ma = technical_indicators(s, TS).select("symbol", "date", "close", "sma_20", "sma_50")
    assert_same_bag([tuple(r) for r in ov.select("symbol", "date", "close", "sma_20", "bb_upper", "bb_lower").collect()],
                    [tuple(r) for r in bb.collect()], rel=1e-9, abs_=1e-9)
    assert_same_bag([tuple(r) for r in ov.select("symbol", "date", "close", "vwap_20").collect()],
                    [tuple(r) for r in vw.collect()])
    assert_same_bag([tuple(r) for r in ov.select("symbol", "date", "close", "sma_20", "sma_50").collect()],
                    [tuple(r) for r in ma.collect()])
