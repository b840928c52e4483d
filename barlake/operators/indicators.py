"""Moving averages, RSI and the combined technical indicator table.

Frames count rows, not days, in bar order (see ``barlake.operators.ordered``),
and a short frame averages what it has, so no mean is ever NULL. The columns
named ``ema_12``/``ema_26`` are plain unweighted means, as the published
table defines them; exponentially weighted ones live in
``barlake.operators.studies.true_ema_macd`` under other names.

All windows share one partitioning (symbol) and one ordering, so the whole
table plans as one shuffle of the distinct bars, one sort and two window
operators (the RSI means are stacked on the price change).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.bars import rsi_label, rsi_value, run_timestamp, trend_label, volume_label
from barlake.operators.ordered import COPY, expand_copies, trailing, windowed_compact
from barlake.operators.staging import DERIVED, derived_columns
from barlake.schemas import INDICATOR_COLUMNS, MOVING_AVERAGE_COLUMNS, RSI_COLUMNS, STAGED_COLUMNS

SMA_LENGTHS = (7, 20, 50, 200)
EMA_LENGTHS = (12, 26)
VOLUME_MEAN_LENGTH = 20
RSI_LENGTH = 14

# Longest frame any indicator looks back over, counting the current row.
INDICATOR_REACH = max(max(SMA_LENGTHS), max(EMA_LENGTHS), VOLUME_MEAN_LENGTH, RSI_LENGTH + 1)


def _ts(run_ts: str | Column | None) -> Column:
    if run_ts is None:
        return F.localtimestamp()
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp_ntz")
    return run_timestamp(run_ts)


def frame_mean(column: str, frame: WindowSpec) -> Column:
    """Mean over a frame; exactly the value itself where the frame holds only one, so equal means compare equal."""
    low = F.min(column).over(frame)
    return F.when(low == F.max(column).over(frame), low.cast("double")).otherwise(F.avg(column).over(frame))


def add_indicator_windows(df: DataFrame, w: WindowSpec) -> DataFrame:
    """Add every indicator column to bars, given the bar-order window ``w``.

    A frame without a change of the close averages to exactly that close, so
    that equal means compare equal. Such frames are told by the row in which
    the close last changed.
    """
    lengths = {f"sma_{n}": n for n in SMA_LENGTHS} | {f"ema_{n}": n for n in EMA_LENGTHS}
    means = [F.avg("close").over(trailing(w, n)).alias(name) for name, n in lengths.items()]
    means.append(F.avg("volume").over(trailing(w, VOLUME_MEAN_LENGTH)).alias(f"avg_volume_{VOLUME_MEAN_LENGTH}"))
    change = (F.col("close") - F.lag("close", 1).over(w)).alias("price_change")
    step1 = df.select("*", *means, change, F.row_number().over(w).alias("_row"))
    d = F.col("price_change")
    step2 = step1.select(
        "*",
        F.when(d > 0, d).otherwise(F.lit(0.0)).alias("_gain"),
        F.when(d < 0, F.abs(d)).otherwise(F.lit(0.0)).alias("_loss"),
        F.when(d.isNull() | (d != 0), F.col("_row")).alias("_changed"),
    )
    step3 = step2.select(
        "*",
        F.avg("_gain").over(trailing(w, RSI_LENGTH)).alias("_avg_gain"),
        F.avg("_loss").over(trailing(w, RSI_LENGTH)).alias("_avg_loss"),
        F.max("_changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_since"),
    )
    since = F.col("_since")
    exact = {
        name: F.when((since == 1) | (F.col("_row") - since >= n - 1), F.col("close")).otherwise(F.col(name))
        for name, n in lengths.items()
    }
    helpers = ("_row", "_gain", "_loss", "_changed", "_avg_gain", "_avg_loss", "_since")
    return step3.select(
        *[exact[c].alias(c) if c in exact else F.col(c) for c in step3.columns if c not in helpers],
        (exact["ema_12"] - exact["ema_26"]).alias("macd"),
        rsi_value("_avg_gain", "_avg_loss").alias("rsi_14"),
    )


def steady_indicators(df: DataFrame) -> DataFrame:
    """Indicator values of a bar whose every frame holds only copies of
    itself: each mean is its own close (volume), the change is 0, so the
    RSI is 100 and MACD 0."""
    return df.select(
        "*",
        *[F.col("close").alias(f"sma_{n}") for n in SMA_LENGTHS],
        *[F.col("close").alias(f"ema_{n}") for n in EMA_LENGTHS],
        F.col("volume").alias(f"avg_volume_{VOLUME_MEAN_LENGTH}"),
        F.lit(0.0).alias("price_change"),
        F.lit(0.0).alias("macd"),
        F.lit(100.0).alias("rsi_14"),
    )


def indicator_compact(staged: DataFrame, extra=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Indicators over collapsed bars: one row per distinct result, with
    ``_copy`` (position among equal rows) and ``_reps`` (rows it stands for).
    ``extra(df, w)`` may add further columns over the same window. ``by``
    names extra columns that separate independent series (such as
    ``run_id`` when many runs are computed in one pass)."""

    def add(df, w):
        out = add_indicator_windows(df, w)
        return extra(out, w) if extra is not None else out

    # what follows from the prices is derived again afterwards instead of being shuffled
    cols = [*by, *[c for c in STAGED_COLUMNS if c not in DERIVED]]
    found = windowed_compact(
        staged.select(*cols), add, INDICATOR_REACH, partition=(*by, "symbol"), keep_position=True,
        steady=steady_indicators if extra is None and not by else None, series=(*by, "loaded_at") if by else (),
    )
    return found.withColumns(derived_columns())


def indicator_frame(staged: DataFrame) -> DataFrame:
    """Staged bars with every indicator column, one row per staged row."""
    return expand_copies(indicator_compact(staged)).drop(COPY)


def moving_averages(staged: DataFrame, run_ts: str | Column | None = None) -> DataFrame:
    """Trailing means of close (7, 20, 50, 200 rows), of volume (20 rows),
    the plain-mean ``ema_12``/``ema_26`` and ``macd = ema_12 - ema_26``."""
    f = indicator_frame(staged)
    cols = [c for c in MOVING_AVERAGE_COLUMNS if c != "transformed_at"]
    return f.select(*cols, _ts(run_ts).alias("transformed_at"))


def rsi(staged: DataFrame, run_ts: str | Column | None = None) -> DataFrame:
    """14-row RSI from simple means of gains and losses, and its label.

    The first row of a symbol has no change, so gain = loss = 0 and RSI 100.
    Rows with a NULL RSI are dropped (none on finite input).
    """
    f = indicator_frame(staged).filter(F.col("rsi_14").isNotNull())
    return f.select(
        "symbol", "date", "close", "price_change", "rsi_14",
        rsi_label("rsi_14").alias("rsi_signal"),
        _ts(run_ts).alias("transformed_at"),
    ).select(*RSI_COLUMNS)


def technical_indicators(staged: DataFrame, run_ts: str | Column | None = None) -> DataFrame:
    """The flagship table: every staged bar with its averages, MACD, RSI and
    the RSI, trend and volume labels. One row per staged row; computed in one
    pass over the bars, with no self-joins, so repeated keys never multiply."""
    f = indicator_frame(staged)
    return f.select(
        *[c for c in INDICATOR_COLUMNS if c not in ("rsi_signal", "trend_signal", "volume_signal", "created_at")],
        rsi_label("rsi_14").alias("rsi_signal"),
        trend_label("sma_7", "sma_20").alias("trend_signal"),
        volume_label("volume", "avg_volume_20").alias("volume_signal"),
        _ts(run_ts).alias("created_at"),
    ).select(*INDICATOR_COLUMNS)


def technical_indicators_joined(
    staged: DataFrame,
    averages: DataFrame,
    rsi_table: DataFrame,
    run_ts: str | Column | None = None,
) -> DataFrame:
    """The combined table assembled from stored tables: staged bars
    left-joined to the stored averages and RSI on ``(symbol, date)``.

    A key that occurs k times would otherwise match k x k x k rows, so each
    stored side is first reduced to one row per key - the key's last row in
    bar order (largest close, then volume / price change) - with a partial
    aggregation. Every staged row then matches at most one row per side, and
    on unique keys the result equals ``technical_indicators``. Unmatched rows
    (for example a NULL symbol) keep NULL indicators.
    """
    ma_vals = ["sma_7", "sma_20", "sma_50", "sma_200", "ema_12", "ema_26", "macd", "avg_volume_20"]
    ma_last = averages.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*ma_vals), F.struct("close", "volume")).alias("ma")
    )
    rsi_last = rsi_table.groupBy("symbol", "date").agg(
        F.max_by(F.struct("rsi_14", "rsi_signal"), F.struct("close", "price_change")).alias("r")
    )
    joined = (
        staged.select(*STAGED_COLUMNS)
        .join(ma_last, ["symbol", "date"], "left")
        .join(rsi_last, ["symbol", "date"], "left")
    )
    return joined.select(
        *[F.col(c) for c in STAGED_COLUMNS if c != "loaded_at"],
        *[F.col(f"ma.{c}").alias(c) for c in ma_vals],
        F.col("r.rsi_14").alias("rsi_14"),
        F.col("r.rsi_signal").alias("rsi_signal"),
        trend_label("ma.sma_7", "ma.sma_20").alias("trend_signal"),
        volume_label("volume", "ma.avg_volume_20").alias("volume_signal"),
        _ts(run_ts).alias("created_at"),
    ).select(*INDICATOR_COLUMNS)


def _trailing_sql(expr: str, n: int, order: str) -> str:
    return f"avg({expr}) OVER (PARTITION BY symbol ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_ORDER = "date, close, open, high, low, volume, rn"

# Expected-result SQL fragment (DuckDB): CTE ``ind`` with every indicator column
# over a CTE ``staged``. ``rn`` fixes one order among fully equal rows so all
# windows see the same sequence.
INDICATOR_CTES = f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date, close, open, high, low, volume) AS rn
    FROM staged
),
changes AS (
    SELECT *,
           {_trailing_sql('close', 7, _ORDER)} AS sma_7,
           {_trailing_sql('close', 20, _ORDER)} AS sma_20,
           {_trailing_sql('close', 50, _ORDER)} AS sma_50,
           {_trailing_sql('close', 200, _ORDER)} AS sma_200,
           {_trailing_sql('volume', 20, _ORDER)} AS avg_volume_20,
           {_trailing_sql('close', 12, _ORDER)} AS ema_12,
           {_trailing_sql('close', 26, _ORDER)} AS ema_26,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY {_ORDER}) AS price_change
    FROM numbered
),
gains AS (
    SELECT *,
           CASE WHEN price_change > 0 THEN price_change ELSE 0 END AS gain,
           CASE WHEN price_change < 0 THEN abs(price_change) ELSE 0 END AS loss
    FROM changes
),
means AS (
    SELECT *, {_trailing_sql('gain', 14, _ORDER)} AS avg_gain, {_trailing_sql('loss', 14, _ORDER)} AS avg_loss
    FROM gains
),
ind AS (
    SELECT *, ema_12 - ema_26 AS macd,
           CASE WHEN avg_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + avg_gain / avg_loss) END AS rsi_14
    FROM means
),
labelled AS (
    SELECT *,
           CASE WHEN rsi_14 >= 70 THEN 'Overbought' WHEN rsi_14 <= 30 THEN 'Oversold' ELSE 'Neutral' END AS rsi_signal,
           CASE WHEN sma_7 > sma_20 THEN 'Bullish' WHEN sma_7 < sma_20 THEN 'Bearish' ELSE 'Neutral' END AS trend_signal,
           CASE WHEN volume > avg_volume_20 THEN 'High Volume' ELSE 'Normal Volume' END AS volume_signal
    FROM ind
)
"""
