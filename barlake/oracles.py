"""Expected-result SQL statements by query name (DuckDB, landing tables as views)."""

from barlake.plans import jobs
from barlake.plans.ingest import INGEST_REPORT_SQL, INGEST_RUN_SQL, RAW_BACKFILL_SQL

ORACLE_SQL = {
    "normalize_bars": jobs.NORMALIZE_BARS_SQL,
    "symbol_universe": jobs.SYMBOL_UNIVERSE_SQL,
    "source_retry_isolation": jobs.SOURCE_RETRY_ISOLATION_SQL,
    "fetch_failures": jobs.FETCH_FAILURES_SQL,
    "source_symbol_history": jobs.SOURCE_SYMBOL_HISTORY_SQL,
    "landing_profile": jobs.LANDING_PROFILE_SQL,
    "run_health": jobs.RUN_HEALTH_SQL,
    "ingest_run": INGEST_RUN_SQL,
    "load_full_refresh": INGEST_RUN_SQL,
    "ingest_report": INGEST_REPORT_SQL,
    "raw_backfill": RAW_BACKFILL_SQL,
    "staged_bars": jobs.STAGED_BARS_SQL,
    "staging_view": jobs.STAGED_BARS_SQL,
    "rejected_bars": jobs.REJECTED_BARS_SQL,
    "symbol_bars": jobs.SYMBOL_BARS_SQL,
    "moving_averages": jobs.MOVING_AVERAGES_SQL,
    "rsi": jobs.RSI_SQL,
    "technical_indicators": jobs.TECHNICAL_INDICATORS_SQL,
    "extreme_signals": jobs.EXTREME_SIGNALS_SQL,
    "signal_feed": jobs.SIGNAL_FEED_SQL,
    "latest_signal_per_symbol": jobs.LATEST_SIGNAL_PER_SYMBOL_SQL,
    "volume_heatmap": jobs.VOLUME_HEATMAP_SQL,
    "bollinger_bands": jobs.BOLLINGER_BANDS_SQL,
    "vwap": jobs.VWAP_SQL,
    "chart_overlays": jobs.CHART_OVERLAYS_SQL,
    "support_resistance": jobs.SUPPORT_RESISTANCE_SQL,
    "weekly_summary": jobs.WEEKLY_SUMMARY_SQL,
    "symbol_statistics": jobs.SYMBOL_STATISTICS_SQL,
    "check_primary_key": jobs.CHECK_PRIMARY_KEY_SQL,
    "check_not_null": jobs.CHECK_NOT_NULL_SQL,
    "row_count_gate": jobs.ROW_COUNT_GATE_SQL,
    "freshness_check": jobs.FRESHNESS_CHECK_SQL,
    "intraday_rollup": jobs.INTRADAY_ROLLUP_SQL,
    "signal_episodes": jobs.SIGNAL_EPISODES_SQL,
    "signal_frequency": jobs.SIGNAL_FREQUENCY_SQL,
    "returns_after_signal": jobs.RETURNS_AFTER_SIGNAL_SQL,
}
