"""Column expressions shared by the operators."""

from barlake.functions.bars import (
    clean_bar_condition,
    daily_range,
    daily_return_pct,
    nan_to_null,
    rsi_label,
    rsi_value,
    run_timestamp,
    trend_label,
    volume_label,
)

__all__ = [
    "clean_bar_condition",
    "daily_range",
    "daily_return_pct",
    "nan_to_null",
    "rsi_label",
    "rsi_value",
    "run_timestamp",
    "trend_label",
    "volume_label",
]
