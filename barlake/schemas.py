"""Table schemas of the published layers, in column order."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]

RAW_BARS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)

# The raw table declares its symbol as VARCHAR(10); longer symbols fail a load.
RAW_SYMBOL_MAX_LENGTH = 10

STAGED_COLUMNS = RAW_COLUMNS + ["daily_range", "daily_return_pct", "loaded_at"]

MOVING_AVERAGE_COLUMNS = [
    "symbol", "date", "close", "volume", "daily_return_pct",
    "sma_7", "sma_20", "sma_50", "sma_200", "avg_volume_20",
    "ema_12", "ema_26", "macd", "transformed_at",
]

RSI_COLUMNS = [
    "symbol", "date", "close", "price_change", "rsi_14", "rsi_signal", "transformed_at",
]

INDICATOR_COLUMNS = RAW_COLUMNS + [
    "daily_range", "daily_return_pct",
    "sma_7", "sma_20", "sma_50", "sma_200", "ema_12", "ema_26", "macd",
    "avg_volume_20", "rsi_14", "rsi_signal", "trend_signal", "volume_signal",
    "created_at",
]

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]

PRICE_HISTORY_COLUMNS = STAGED_COLUMNS + VERSION_COLUMNS
PRICE_HISTORY_TRACKED = ["close", "volume", "high", "low"]

SIGNAL_HISTORY_SOURCE_COLUMNS = ["symbol", "date", "close", "price_change", "rsi_14", "rsi_signal"]
SIGNAL_HISTORY_COLUMNS = SIGNAL_HISTORY_SOURCE_COLUMNS + VERSION_COLUMNS
SIGNAL_HISTORY_TRACKED = ["rsi_14", "rsi_signal"]

HISTORY_KEY = ["symbol", "date"]

CHECK_REPORT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("passed", BooleanType()),
    ]
)

TIMESTAMP = TimestampNTZType()
