"""Each job against its expected-result SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from barlake.oracles import ORACLE_SQL
from barlake.plans import jobs
from tests.compare import assert_same_bag
from tests.conftest import data_dir

TABLES = ("load_runs", "symbol_batches", "fetch_attempts", "quote_landing")

JOBS = {
    "normalize_bars": jobs.normalize_bars,
    "symbol_universe": jobs.symbol_universe,
    "source_retry_isolation": jobs.source_retry_isolation,
    "fetch_failures": jobs.fetch_failures,
    "source_symbol_history": jobs.source_symbol_history,
    "landing_profile": jobs.landing_profile,
    "run_health": jobs.run_health,
    "ingest_run": jobs.ingest_run,
    "load_full_refresh": jobs.load_full_refresh,
    "ingest_report": jobs.ingest_report,
    "raw_backfill": jobs.raw_backfill,
    "staged_bars": jobs.staged_bars,
    "staging_view": jobs.staging_view,
    "rejected_bars": jobs.rejected_bars,
    "symbol_bars": jobs.symbol_bars,
    "moving_averages": jobs.moving_averages,
    "rsi": jobs.rsi,
    "technical_indicators": jobs.technical_indicators,
    "extreme_signals": jobs.extreme_signals,
    "signal_feed": jobs.signal_feed,
    "latest_signal_per_symbol": jobs.latest_signal_per_symbol,
    "volume_heatmap": jobs.volume_heatmap,
    "bollinger_bands": jobs.bollinger_bands,
    "vwap": jobs.vwap,
    "chart_overlays": jobs.chart_overlays,
    "support_resistance": jobs.support_resistance,
    "weekly_summary": jobs.weekly_summary,
    "symbol_statistics": jobs.symbol_statistics,
    "check_primary_key": jobs.check_primary_key,
    "check_not_null": jobs.check_not_null,
    "row_count_gate": jobs.row_count_gate,
    "freshness_check": jobs.freshness_check,
    "intraday_rollup": jobs.intraday_rollup,
    "signal_episodes": jobs.signal_episodes,
    "signal_frequency": jobs.signal_frequency,
    "returns_after_signal": jobs.returns_after_signal,
}


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, sf, name):
    folder = data_dir(sf)
    got = [tuple(r) for r in JOBS[name](spark, folder).collect()]
    want = duck(folder).execute(ORACLE_SQL[name]).fetchall()
    assert_same_bag(got, want, rel=1e-8, abs_=1e-8)
