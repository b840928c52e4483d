"""Further studies on the staged bars: Bollinger bands, VWAP, support and
resistance, true exponential averages, weekly bars, symbol statistics,
return quantiles, an intraday roll-up and a weekday volume profile.

Rolling studies use the balanced bar-order windows of
``barlake.operators.ordered``; summaries are plain grouped aggregations,
whose partial aggregation collapses repeated rows before any shuffle.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from barlake.functions.bars import nan_to_null
from barlake.operators.ordered import BAR_ORDER, trailing, windowed
from barlake.schemas import RAW_COLUMNS

# The grouped pandas function below runs on executors; ship it by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND_LENGTH = 20
BAND_WIDTH = 2.0
VWAP_LENGTH = 20
LEVEL_LENGTH = 20
EMA_SPANS = (12, 26)


def bollinger_bands(staged: DataFrame, n: int = BAND_LENGTH, k: float = BAND_WIDTH) -> DataFrame:
    """Mean close over the row and up to ``n - 1`` rows before it, plus and
    minus ``k`` population standard deviations of those closes."""

    def add(df, w):
        f = trailing(w, n)
        return df.select(
            "*", F.avg("close").over(f).alias("bb_middle"), F.stddev_pop("close").over(f).alias("_sd")
        )

    def steady(df):
        return df.select("*", F.col("close").alias("bb_middle"), F.lit(0.0).alias("_sd"))

    out = windowed(staged.select(*RAW_COLUMNS), add, n, steady=steady)
    return out.select(
        "symbol", "date", "close", "bb_middle",
        (F.col("bb_middle") + F.lit(k) * F.col("_sd")).alias("bb_upper"),
        (F.col("bb_middle") - F.lit(k) * F.col("_sd")).alias("bb_lower"),
    )


def vwap(staged: DataFrame, n: int = VWAP_LENGTH) -> DataFrame:
    """Volume-weighted mean close over ``n`` rows; NULL when no volume traded."""

    def add(df, w):
        f = trailing(w, n)
        return df.select(
            "*",
            F.sum(F.col("close") * F.col("volume")).over(f).alias("_pv"),
            F.sum("volume").over(f).alias("_v"),
        )

    def steady(df):
        return df.select("*", (F.col("close") * F.col("volume")).alias("_pv"), F.col("volume").alias("_v"))

    out = windowed(staged.select(*RAW_COLUMNS), add, n, steady=steady)
    return out.select(
        "symbol", "date", "close", "volume",
        F.try_divide(F.col("_pv"), F.nullif(F.col("_v"), F.lit(0.0))).alias(f"vwap_{n}"),
    )


def support_resistance(staged: DataFrame, n: int = LEVEL_LENGTH) -> DataFrame:
    """Smallest low and largest high over the row and ``n - 1`` rows before it."""

    def add(df, w):
        f = trailing(w, n)
        return df.select(
            "*", F.min("low").over(f).alias(f"support_{n}"), F.max("high").over(f).alias(f"resistance_{n}")
        )

    def steady(df):
        return df.select("*", F.col("low").alias(f"support_{n}"), F.col("high").alias(f"resistance_{n}"))

    out = windowed(staged.select(*RAW_COLUMNS), add, n, steady=steady)
    return out.select("symbol", "date", "low", "high", f"support_{n}", f"resistance_{n}")


_EMA_STATE = (
    "symbol string, date date, open double, high double, low double, close double, volume double, "
    "_n long, _first boolean, " + ", ".join(f"_prev_{s} double" for s in EMA_SPANS)
)


def _ema_entry_states(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per symbol (bar order, equal rows collapsed with count ``_n``): the
    exponential average just before each distinct row's first copy."""
    pdf = pdf.sort_values(list(BAR_ORDER), kind="mergesort").reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype=float)
    n = pdf["_n"].to_numpy(dtype=np.int64)
    pdf["_first"] = np.arange(len(pdf)) == 0
    for span in EMA_SPANS:
        a = 2.0 / (span + 1.0)
        prev = np.empty(len(pdf))
        e = 0.0
        for i in range(len(pdf)):
            c = close[i]
            prev[i] = c if i == 0 else e
            first = c if i == 0 else a * c + (1.0 - a) * prev[i]
            e = c + (1.0 - a) ** (n[i] - 1) * (first - c) if n[i] > 1 else first
        pdf[f"_prev_{span}"] = prev
    return pdf


def true_ema_macd(staged: DataFrame) -> DataFrame:
    """Exponentially weighted averages of close with ``a = 2 / (n + 1)`` for
    n = 12 and 26 (first row: the close; later rows: ``a * close + (1 - a) *
    previous``) and their difference ``true_macd``.

    The recursion is sequential, so it runs once per symbol in a grouped
    pandas function - over *distinct* bars with their copy counts, which keeps
    every group as small as the symbol's calendar. Copies of one bar then get
    their values from the closed form ``c + (1 - a)^(j - 1) * (e_1 - c)`` in
    Spark, where ``e_1`` is the first copy's recursive value.
    """
    collapsed = staged.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    states = collapsed.groupBy("symbol").applyInPandas(_ema_entry_states, _EMA_STATE)
    j = F.col("_j")
    with_copies = states
    # copy index j = 1.._n, generated in bounded chunks
    chunk = F.lit(4096).cast("long")
    n_chunks = F.floor((F.col("_n") + chunk - F.lit(1)) / chunk).cast("long")
    rows = with_copies.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - F.lit(1))))
    # a symbol's bars lie in one task here; deal them out before they multiply
    rows = rows.repartition(F.xxhash64(*RAW_COLUMNS, "_chunk"))
    size = F.least(chunk, F.col("_n") - F.col("_chunk") * chunk)
    rows = rows.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    rows = rows.withColumn("_j", F.col("_chunk") * chunk + F.col("_k"))
    cols = {}
    for span in EMA_SPANS:
        a = 2.0 / (span + 1.0)
        c = F.col("close")
        first = F.when(F.col("_first"), c).otherwise(F.lit(a) * c + F.lit(1.0 - a) * F.col(f"_prev_{span}"))
        later = c + F.pow(F.lit(1.0 - a), (j - F.lit(1)).cast("double")) * (first - c)
        cols[f"true_ema_{span}"] = F.when(j == 1, first).otherwise(later)
    out = rows.withColumns(cols)
    return out.select(
        "symbol", "date", "close", "true_ema_12", "true_ema_26",
        (F.col("true_ema_12") - F.col("true_ema_26")).alias("true_macd"),
    )


def _order_key():
    return F.struct(*[F.col(c) for c in BAR_ORDER])


def weekly_summary(staged: DataFrame) -> DataFrame:
    """Weekly bars (weeks start on Monday): first open, last close in bar
    order, highest high, lowest low, total volume and row count."""
    week = F.date_trunc("week", F.col("date")).cast("date")
    return (
        staged.withColumn("week_start", week)
        .groupBy("symbol", "week_start")
        .agg(
            F.min_by("open", _order_key()).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", _order_key()).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).cast("long").alias("bars"),
        )
    )


def symbol_statistics(staged: DataFrame) -> DataFrame:
    """Per symbol: date span, rows, close range and mean, mean and sample
    standard deviation of the same-day return, total volume."""
    return staged.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("close").alias("mean_close"),
        F.avg("daily_return_pct").alias("mean_return_pct"),
        F.stddev_samp("daily_return_pct").alias("sd_return_pct"),
        F.sum("volume").alias("total_volume"),
    )


QUANTILES = (0.05, 0.5, 0.95)
QUANTILE_ERROR = 0.01


def return_quantiles_approx(staged: DataFrame, error: float = QUANTILE_ERROR) -> DataFrame:
    """The 5th, 50th and 95th percentiles of each symbol's same-day return, as
    values taken from the data, with the row count.

    Returns are counted per distinct value first, so repeated bars collapse
    before the shuffle. Of the values with a share of smaller rows within
    ``error`` of the quantile, the nearest is taken; where none is, the value
    whose repeats cover the quantile.
    """
    value = F.col("daily_return_pct")
    counts = staged.groupBy("symbol", value).agg(F.count(F.lit(1)).alias("_n"), F.count(value).alias("_valued"))
    by_value = Window.partitionBy("symbol").orderBy(value)
    ranked = counts.withColumns({
        "_below": F.sum("_valued").over(by_value) - F.col("_valued"),
        "_bars": F.sum("_n").over(Window.partitionBy("symbol")),
    }).withColumn("_v", value)
    picks = []
    for name, q in zip(("p05", "p50", "p95"), QUANTILES):
        at, slack = F.col("_bars") * q, F.col("_bars") * error
        near = F.col("_below").between(F.floor(at - slack), F.ceil(at + slack)) & value.isNotNull()
        nearest = F.min(F.when(near, F.struct(F.abs(F.col("_below") - at).alias("off"), "_v")))["_v"]
        picks.append(F.coalesce(nearest, F.max(F.when(F.col("_below") <= at, value))).alias(name))
    return ranked.groupBy("symbol").agg(F.sum("_n").cast("long").alias("bars"), *picks)


def intraday_rollup(landing: DataFrame) -> DataFrame:
    """Landed bars with times of day rolled up to one bar per symbol and day.

    Rows are first reduced to distinct ``(symbol, bar_ts, prices, volume)``
    (NaN as NULL), so copies landed by several batches count once. Open is
    the open at the earliest time and close the close at the latest (the
    smallest value when several rows share that time); high, low and volume
    ignore NULLs.
    """
    prices = ["open", "high", "low", "close"]
    d = (
        landing.filter(F.col("bar_ts").isNotNull())
        .select("symbol", "bar_ts", *[nan_to_null(c).alias(c) for c in prices], "volume")
        .distinct()
    )
    first_key = F.struct(F.col("bar_ts"), F.col("open").isNull(), F.col("open"))
    last_key = F.struct(F.col("bar_ts"), F.col("close").isNotNull(), -F.col("close"))
    return (
        d.groupBy("symbol", F.to_date("bar_ts").alias("date"))
        .agg(
            F.min_by("open", first_key).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", last_key).alias("close"),
            F.sum("volume").cast("long").alias("volume"),
            F.count(F.lit(1)).cast("long").alias("bars"),
            F.min("bar_ts").alias("first_ts"),
            F.max("bar_ts").alias("last_ts"),
        )
    )


WEEKDAYS = (("mon", 2), ("tue", 3), ("wed", 4), ("thu", 5), ("fri", 6))  # Spark dayofweek: Sunday = 1


def volume_heatmap(indicators: DataFrame) -> DataFrame:
    """Per symbol, the mean of ``volume / avg_volume_20`` by weekday (Monday
    to Friday), skipping rows whose 20-row mean volume is 0."""
    ratio = F.col("volume") / F.col("avg_volume_20")
    ok = F.col("avg_volume_20") != 0
    dow = F.dayofweek("date")
    return indicators.groupBy("symbol").agg(
        *[F.avg(F.when(ok & (dow == d), ratio)).alias(name) for name, d in WEEKDAYS]
    )


def chart_overlays(staged: DataFrame) -> DataFrame:
    """One row per staged bar with the usual price-chart overlays - close,
    20- and 50-row means, Bollinger bands and 20-row VWAP - from one window
    pass, so no join of separately computed studies is needed."""

    def add(df, w):
        f20, f50 = trailing(w, BAND_LENGTH), trailing(w, 50)
        return df.select(
            "*",
            F.avg("close").over(f20).alias("sma_20"),
            F.avg("close").over(f50).alias("sma_50"),
            F.stddev_pop("close").over(f20).alias("_sd"),
            F.sum(F.col("close") * F.col("volume")).over(trailing(w, VWAP_LENGTH)).alias("_pv"),
            F.sum("volume").over(trailing(w, VWAP_LENGTH)).alias("_v"),
        )

    def steady(df):
        return df.select(
            "*", F.col("close").alias("sma_20"), F.col("close").alias("sma_50"), F.lit(0.0).alias("_sd"),
            (F.col("close") * F.col("volume")).alias("_pv"), F.col("volume").alias("_v"),
        )

    out = windowed(staged.select(*RAW_COLUMNS), add, 50, steady=steady)
    return out.select(
        "symbol", "date", "close", "sma_20", "sma_50",
        (F.col("sma_20") + F.lit(BAND_WIDTH) * F.col("_sd")).alias("bb_upper"),
        (F.col("sma_20") - F.lit(BAND_WIDTH) * F.col("_sd")).alias("bb_lower"),
        F.try_divide(F.col("_pv"), F.nullif(F.col("_v"), F.lit(0.0))).alias("vwap_20"),
    )
