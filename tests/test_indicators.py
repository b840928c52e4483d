"""Indicator rules on small hand-built series."""

import datetime as dt
import random

import pandas as pd
import pytest

from barlake.operators.indicators import technical_indicators, rsi as rsi_op
from barlake.operators.staging import staged_bars
from barlake.schemas import RAW_BARS

TS = "2026-01-05 18:30:00"


def bars(spark, rows):
    """rows: (symbol, day offset, open, high, low, close, volume)."""
    base = dt.date(2025, 1, 6)
    data = [(s, base + dt.timedelta(days=d), o, h, l, c, v) for s, d, o, h, l, c, v in rows]
    return spark.createDataFrame(data, RAW_BARS)


def series(spark, symbol, closes, volumes=None, gap_after=None):
    rows = []
    day = 0
    for i, c in enumerate(closes):
        v = 100.0 if volumes is None else float(volumes[i])
        rows.append((symbol, day, c, c + 1.0, max(c - 1.0, 0.01), c, v))
        day += 3 if gap_after is not None and i == gap_after else 1
    return rows


def by_date(df):
    return df.orderBy("date").collect()


def test_hand_computed_rows(spark):
    closes = [10.0, 11.0, 10.5, 10.5, 12.0, 9.0, 9.5, 8.0]
    vols = [100, 200, 150, 150, 50, 400, 100, 0]
    staged = staged_bars(bars(spark, series(spark, "AAA", closes, vols, gap_after=4)), TS)
    got = by_date(technical_indicators(staged, TS))
    sma7 = [10, 10.5, 10.5, 10.5, 10.8, 10.5, 10.3571, 10.0714]
    sma20 = [10, 10.5, 10.5, 10.5, 10.8, 10.5, 10.3571, 10.0625]
    avgv = [100, 150, 150, 150, 130, 175, 164.2857, 143.75]
    rsi = [100, 100, 66.6667, 66.6667, 83.3333, 41.6667, 46.1538, 37.5]
    rsig = ["Overbought", "Overbought", "Neutral", "Neutral", "Overbought", "Neutral", "Neutral", "Neutral"]
    trend = ["Neutral"] * 7 + ["Bullish"]
    vsig = ["Normal Volume", "High Volume", "Normal Volume", "Normal Volume", "Normal Volume",
            "High Volume", "Normal Volume", "Normal Volume"]
    for i, r in enumerate(got):
        assert r.sma_7 == pytest.approx(sma7[i], abs=1e-4)
        assert r.sma_20 == pytest.approx(sma20[i], abs=1e-4)
        assert r.avg_volume_20 == pytest.approx(avgv[i], abs=1e-4)
        assert r.rsi_14 == pytest.approx(rsi[i], abs=1e-4)
        assert r.macd == 0
        assert (r.rsi_signal, r.trend_signal, r.volume_signal) == (rsig[i], trend[i], vsig[i])


def test_rising_falling_flat_and_thresholds(spark):
    rows = (
        series(spark, "UP", [float(i) for i in range(1, 251)])
        + series(spark, "DOWN", [float(251 - i) for i in range(1, 251)])
        + series(spark, "FLAT", [10.0] * 30)
        + series(spark, "T70", [10.0, 17.0, 14.0])
        + series(spark, "T30", [10.0, 13.0, 6.0])
        + series(spark, "DROP", [20.0] + [10.0] * 15)
    )
    staged = staged_bars(bars(spark, rows), TS)
    ti = technical_indicators(staged, TS).toPandas().sort_values(["symbol", "date"])
    up = ti[ti.symbol == "UP"].reset_index(drop=True)
    for n in (7, 20, 50, 200):
        for i in (0, n - 2, n - 1, 249):
            row = i + 1
            expect = (row + 1) / 2 if row <= n else row - (n - 1) / 2
            assert up[f"sma_{n}"][i] == pytest.approx(expect)
    assert (up.macd[25:] == 7).all() and (up.rsi_14 == 100).all()
    assert (up.trend_signal[7:] == "Bullish").all() and (up.trend_signal[:7] == "Neutral").all()
    down = ti[ti.symbol == "DOWN"].reset_index(drop=True)
    assert down.rsi_14[0] == 100 and (down.rsi_14[1:] == 0).all()
    assert (down.macd[25:] == -7).all() and (down.trend_signal[7:] == "Bearish").all()
    flat = ti[ti.symbol == "FLAT"]
    assert (flat.rsi_14 == 100).all() and (flat.rsi_signal == "Overbought").all()
    assert (flat.trend_signal == "Neutral").all()
    t70 = ti[ti.symbol == "T70"].rsi_14.iloc[-1]
    t30 = ti[ti.symbol == "T30"].rsi_14.iloc[-1]
    assert t70 == 70.0 and ti[ti.symbol == "T70"].rsi_signal.iloc[-1] == "Overbought"
    assert t30 == 30.0 and ti[ti.symbol == "T30"].rsi_signal.iloc[-1] == "Oversold"
    drop = ti[ti.symbol == "DROP"].reset_index(drop=True)
    assert (drop.rsi_14[1:15] == 0).all() and drop.rsi_14[15] == 100


def naive_indicators(pdf: pd.DataFrame) -> pd.DataFrame:
    """Row-by-row computation: sort each symbol in bar order and compute the
    windows with pandas rolling means."""
    out = []
    for _, g in pdf.sort_values(["symbol", "date", "close", "open", "high", "low", "volume"]).groupby("symbol"):
        g = g.copy()
        for n in (7, 20, 50, 200):
            g[f"sma_{n}"] = g.close.rolling(n, min_periods=1).mean()
        g["avg_volume_20"] = g.volume.rolling(20, min_periods=1).mean()
        ch = g.close.diff()
        gain = ch.where(ch > 0, 0.0).fillna(0.0)
        loss = (-ch).where(ch < 0, 0.0).fillna(0.0)
        ag = gain.rolling(14, min_periods=1).mean()
        al = loss.rolling(14, min_periods=1).mean()
        g["rsi_14"] = [100.0 if l == 0 else 100.0 - 100.0 / (1.0 + a / l) for a, l in zip(ag, al)]
        out.append(g)
    return pd.concat(out)


def test_heavy_repeats_match_plain_windows(spark):
    """A symbol landed hundreds of times per bar (more copies than twice the
    longest frame) gives exactly the plain row-by-row window results."""
    rnd = random.Random(7)
    rows = []
    for d in range(30):
        c = 100 + rnd.randint(-20, 20) / 4
        copies = 5000 if d % 3 == 0 else rnd.randint(1, 3)
        rows += [("HOT", d, c, c + 1, c - 1, c, 1000.0)] * copies
        c2 = 50 + rnd.randint(-8, 8) / 4
        rows.append(("COLD", d, c2, c2 + 1, c2 - 1, c2, 10.0 + d))
    staged = staged_bars(bars(spark, rows), TS)
    got = technical_indicators(staged, TS).toPandas()
    want = naive_indicators(staged.toPandas())
    assert len(got) == len(want) == len(rows)
    cols = ["sma_7", "sma_20", "sma_50", "sma_200", "avg_volume_20", "rsi_14"]
    for sym in ("HOT", "COLD"):
        for c in cols:
            a = sorted(got[got.symbol == sym][c].round(9))
            b = sorted(want[want.symbol == sym][c].round(9))
            assert a == b, (sym, c)
    r = rsi_op(staged, TS)
    assert r.count() == len(rows)


def test_studies_with_heavy_repeats_match_plain_windows(spark):
    """Bands, VWAP and levels over a bar repeated far beyond the frame length."""
    from barlake.operators import studies

    rows = []
    for d in range(12):
        c = 40 + (d % 5) / 4
        rows += [("HOT", d, c, c + 1, c - 1, c, 0.0 if d == 3 else 50.0)] * (130 if d % 2 else 1)
    staged = staged_bars(bars(spark, rows), TS)
    pdf = staged.toPandas().sort_values(["symbol", "date", "close", "open", "high", "low", "volume"])
    want_mid = pdf.close.rolling(20, min_periods=1).mean()
    want_sd = pdf.close.rolling(20, min_periods=1).std(ddof=0)
    want_lo = pdf.low.rolling(20, min_periods=1).min()
    pv = (pdf.close * pdf.volume).rolling(20, min_periods=1).sum()
    v = pdf.volume.rolling(20, min_periods=1).sum()
    want_vwap = [None if x == 0 else p / x for p, x in zip(pv, v)]
    bb = studies.bollinger_bands(staged).toPandas()
    assert sorted(bb.bb_middle.round(9)) == sorted(want_mid.round(9))
    assert sorted((bb.bb_upper - bb.bb_middle).round(6)) == sorted((2 * want_sd).round(6))
    sr = studies.support_resistance(staged).toPandas()
    assert sorted(sr.support_20) == sorted(want_lo)
    vw = studies.vwap(staged).toPandas()
    assert sorted(round(x, 9) for x in vw.vwap_20 if x == x and x is not None) == sorted(
        round(x, 9) for x in want_vwap if x is not None
    )


def test_joined_form_equals_fused_on_unique_keys(spark):
    from barlake.operators.indicators import moving_averages, technical_indicators_joined

    rows = series(spark, "AAA", [float(10 + (i * 7) % 5) for i in range(60)]) + series(
        spark, "BBB", [float(20 + (i * 3) % 4) for i in range(40)]
    )
    staged = staged_bars(bars(spark, rows), TS)
    fused = sorted(map(tuple, technical_indicators(staged, TS).collect()))
    joined = technical_indicators_joined(staged, moving_averages(staged, TS), rsi_op(staged, TS), TS)
    assert sorted(map(tuple, joined.collect())) == fused
