"""Column expressions for bars, returns, RSI and signal labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signal labels, spelled exactly as the published tables carry them.
OVERBOUGHT = "Overbought"
OVERSOLD = "Oversold"
NEUTRAL = "Neutral"
BULLISH = "Bullish"
BEARISH = "Bearish"
HIGH_VOLUME = "High Volume"
NORMAL_VOLUME = "Normal Volume"

# RSI thresholds; both bounds are inclusive.
RSI_OVERBOUGHT_AT = 70.0
RSI_OVERSOLD_AT = 30.0


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Double column with NaN replaced by NULL (NULL stays NULL)."""
    return F.nanvl(_c(c).cast("double"), F.lit(None).cast("double"))


def run_timestamp(ts: str) -> Column:
    """A run timestamp literal (wall-clock text) as TIMESTAMP_NTZ."""
    return F.lit(ts).cast("timestamp_ntz")


def clean_bar_condition() -> Column:
    """The staging rule: a bar is kept when it has a date, four positive
    prices, a non-negative volume and a high at least as large as the low.

    Comparisons with NULL are NULL, which ``filter`` treats as false, so NULL
    prices and volumes drop out. NaN must already be NULL (see ``nan_to_null``)
    because Spark orders NaN above every number.
    """
    return (
        F.col("date").isNotNull()
        & (F.col("open") > 0)
        & (F.col("high") > 0)
        & (F.col("low") > 0)
        & (F.col("close") > 0)
        & (F.col("volume") >= 0)
        & (F.col("high") >= F.col("low"))
    )


def daily_range(high: str | Column = "high", low: str | Column = "low") -> Column:
    return _c(high) - _c(low)


def daily_return_pct(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """Same-day return in percent, ``(close - open) / open * 100``; NULL when
    open is 0 (not a close-to-close return)."""
    return F.try_divide(_c(close) - _c(open_), F.nullif(_c(open_), F.lit(0.0))) * F.lit(100.0)


def rsi_value(avg_gain: str | Column, avg_loss: str | Column) -> Column:
    """``100`` when the average loss is 0, else ``100 - 100 / (1 + g / l)``,
    evaluated in exactly that order so threshold ties are reproducible."""
    g, l = _c(avg_gain), _c(avg_loss)
    return F.when(l == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.try_divide(g, F.nullif(l, F.lit(0.0))))
    )


def rsi_label(rsi: str | Column) -> Column:
    r = _c(rsi)
    return (
        F.when(r >= RSI_OVERBOUGHT_AT, F.lit(OVERBOUGHT))
        .when(r <= RSI_OVERSOLD_AT, F.lit(OVERSOLD))
        .otherwise(F.lit(NEUTRAL))
    )


def trend_label(short_mean: str | Column, long_mean: str | Column) -> Column:
    """A state, not a crossover: Bullish above, Bearish below, else Neutral."""
    s, l = _c(short_mean), _c(long_mean)
    return F.when(s > l, F.lit(BULLISH)).when(s < l, F.lit(BEARISH)).otherwise(F.lit(NEUTRAL))


def volume_label(volume: str | Column, mean_volume: str | Column) -> Column:
    return F.when(_c(volume) > _c(mean_volume), F.lit(HIGH_VOLUME)).otherwise(F.lit(NORMAL_VOLUME))
