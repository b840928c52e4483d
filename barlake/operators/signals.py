"""Signal reports: extremes, feeds, episodes, latest rows, forward returns.

Reports that need a row's position (newest rows, episodes, forward returns)
work on the compact indicator rows of ``indicator_compact``: each compact
row stands for ``_reps`` consecutive identical rows, so positions are sums of
``_reps`` and no symbol is ever expanded inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.bars import OVERBOUGHT, OVERSOLD, rsi_label, trend_label, volume_label
from barlake.operators.history import match_columns, with_match_columns
from barlake.operators.ordered import BAR_ORDER, COPY, REPS, position

EXTREMES = (OVERBOUGHT, OVERSOLD)


def extreme_signals(rsi: DataFrame) -> DataFrame:
    """RSI rows labelled exactly 'Overbought' or 'Oversold'; repeats kept."""
    return rsi.filter(F.col("rsi_signal").isin(*EXTREMES)).select(
        "symbol", "date", "close", "price_change", "rsi_14", "rsi_signal"
    )


def signal_feed(rsi: DataFrame) -> DataFrame:
    """All extreme RSI rows across symbols, newest day first."""
    return (
        rsi.filter(F.col("rsi_signal").isin(*EXTREMES))
        .select("symbol", "date", "close", "rsi_14", "rsi_signal")
        .orderBy(F.col("date").desc())
    )


def labelled(compact: DataFrame) -> DataFrame:
    """Compact indicator rows with the three labels."""
    return compact.withColumns(
        {
            "rsi_signal": rsi_label("rsi_14"),
            "trend_signal": trend_label("sma_7", "sma_20"),
            "volume_signal": volume_label("volume", "avg_volume_20"),
        }
    )


def newest_rows(compact: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """The last ``n`` rows per symbol in bar order, newest first, with
    ``rank`` 1 for the newest. Repeated dates are resolved by position.

    Compact rows are ranked newest first; only the first ``n`` compact rows
    can hold the newest ``n`` rows, and each is expanded to the copies that
    still fit under ``n``.
    """
    w = Window.partitionBy("symbol").orderBy(position().desc())
    top = compact.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    before = F.coalesce(
        F.sum(REPS).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")
    )
    top = top.withColumn("_before", before).filter(F.col("_before") < n)
    take = F.least(F.col(REPS), F.lit(n) - F.col("_before")).cast("int")
    out = top.withColumn("_i", F.explode(F.sequence(F.lit(1), take)))
    return out.select((F.col("_before") + F.col("_i")).cast("int").alias("rank"), *columns)


def latest_per_symbol(compact: DataFrame, columns: list[str]) -> DataFrame:
    """Each symbol's last row in bar order (a partial aggregation)."""
    rest = [c for c in columns if c != "symbol"]
    g = compact.groupBy("symbol").agg(F.max_by(F.struct(*rest), position()).alias("_r"))
    return g.select("symbol", *[F.col(f"_r.{c}").alias(c) for c in rest])


def add_episode_windows(df: DataFrame, w) -> DataFrame:
    """Episode numbering over the bar-order window ``w`` (rsi_14 present):
    an episode starts at an extreme row whose previous row has another label.
    """
    lab = rsi_label("rsi_14")
    prev = F.lag(lab, 1).over(w)
    df = df.withColumn("rsi_signal", lab)
    start = F.col("rsi_signal").isin(*EXTREMES) & (prev.isNull() | (prev != F.col("rsi_signal")))
    df = df.withColumn("_start", start.cast("int"))
    return df.withColumn(
        "episode_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )


def episodes(compact_with_episodes: DataFrame) -> DataFrame:
    """One row per overbought/oversold episode: its number within the symbol,
    label, first and last date, row count and entry and exit close."""
    ext = compact_with_episodes.filter(F.col("rsi_signal").isin(*EXTREMES))
    pos = position()
    return (
        ext.groupBy("symbol", "episode_no")
        .agg(
            F.first("rsi_signal").alias("rsi_signal"),
            F.min_by("date", pos).alias("start_date"),
            F.max_by("date", pos).alias("end_date"),
            F.sum(REPS).cast("long").alias("bars"),
            F.min_by("close", pos).alias("entry_close"),
            F.max_by("close", pos).alias("exit_close"),
        )
        .select("symbol", "episode_no", "rsi_signal", "start_date", "end_date", "bars", "entry_close", "exit_close")
    )


def signal_frequency(episode_rows: DataFrame) -> DataFrame:
    """Per symbol and extreme label: episodes, rows in them, mean and longest."""
    return episode_rows.groupBy("symbol", "rsi_signal").agg(
        F.count(F.lit(1)).cast("long").alias("episodes"),
        F.sum("bars").cast("long").alias("bars"),
        (F.sum("bars") / F.count(F.lit(1))).cast("double").alias("mean_bars"),
        F.max("bars").cast("long").alias("longest"),
    )


FORWARD_STEPS = (1, 5, 10)


def add_forward_returns(df: DataFrame, w) -> DataFrame:
    """Forward return in percent ``k`` rows later in the symbol, for each k."""
    return df.select(
        "*",
        *[
            ((F.lead("close", k).over(w) - F.col("close")) / F.col("close") * F.lit(100.0)).alias(f"_ret_{k}")
            for k in FORWARD_STEPS
        ],
    )


def returns_after_signal(compact_with_returns: DataFrame) -> DataFrame:
    """Per extreme label: how many rows, the mean forward 1-, 5- and 10-row
    return (NULL returns skipped) and how many rows had a 10-row return."""
    ext = compact_with_returns.withColumn("rsi_signal", rsi_label("rsi_14")).filter(
        F.col("rsi_signal").isin(*EXTREMES)
    )
    reps = F.col(REPS)
    aggs = [F.sum(reps).cast("long").alias("signals")]
    for k in FORWARD_STEPS:
        r = F.col(f"_ret_{k}")
        aggs.append(
            (F.sum(r * reps) / F.sum(F.when(r.isNotNull(), reps))).alias(f"mean_ret_{k}")
        )
    aggs.append(F.coalesce(F.sum(F.when(F.col("_ret_10").isNotNull(), reps)), F.lit(0)).cast("long").alias("n_ret_10"))
    return ext.groupBy("rsi_signal").agg(*aggs)


def signal_source(compact: DataFrame, by: tuple[str, ...] = (), matched: bool = False) -> DataFrame:
    """The signal history's source for one run: extreme RSI rows, one per
    ``(symbol, date)`` - the last such row in RSI order. ``by`` keeps
    independent series (such as runs) apart; ``matched`` groups on the key's
    stand-in columns so the rows come out partitioned like a bucketed
    history."""
    ext = compact.withColumn("rsi_signal", rsi_label("rsi_14")).filter(F.col("rsi_signal").isin(*EXTREMES))
    keep = ["close", "price_change", "rsi_14", "rsi_signal"]
    order = F.struct(*[F.col(c) for c in BAR_ORDER if c != "date"], F.col(COPY))
    if matched:
        keys = match_columns(("symbol", "date"))
        ext = with_match_columns(ext, ("symbol", "date"))
        g = ext.groupBy(*by, *keys).agg(F.max_by(F.struct("symbol", "date", *keep), order).alias("_r"))
        return g.select(*by, *[F.col(f"_r.{c}").alias(c) for c in ("symbol", "date", *keep)], *keys)
    g = ext.groupBy(*by, "symbol", "date").agg(F.max_by(F.struct(*keep), order).alias("_r"))
    return g.select(*by, "symbol", "date", *[F.col(f"_r.{c}").alias(c) for c in keep])
