"""Ready-to-run jobs: each takes a Spark session and the folder holding the
landing tables (``load_runs``, ``symbol_batches``, ``fetch_attempts``,
``quote_landing``) plus optional parameters, and returns a DataFrame.

Jobs that write tables publish them into a ``Warehouse`` - by default a new
one under the cluster's shared folder (``spark.checkpoint.dir``) - and return
what they published, read back. Parameters default to the latest load run.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.bars import clean_bar_condition, daily_range, daily_return_pct, nan_to_null, run_timestamp
from barlake.operators import indicators as ind
from barlake.operators import quality, signals, studies
from barlake.operators.history import history_changes, rebuild_versions
from barlake.operators.indicators import INDICATOR_CTES
from barlake.operators.staging import REJECTED_CTE, STAGED_CTE
from barlake.operators.ordered import CHUNK, expand_copies, position
from barlake.operators.relational import rows_equal, union_all
from barlake.operators.staging import rejected_bars as rejected_rows
from barlake.operators.staging import staged_bars as stage
from barlake.plans import ingest as ing
from barlake.plans.ingest import RAW_BARS_OF_LATEST_RUN_CTES
from barlake.plans import refresh as rf
from barlake.plans.tables import Warehouse
from barlake.schemas import INDICATOR_COLUMNS, PRICE_HISTORY_COLUMNS, RAW_COLUMNS
from barlake.sources import attempts as att
from barlake.sources import quotes
from barlake.sources.landing import Landing, RunInfo, parse_period_days
from barlake.sources.universe import symbol_universe as universe

BENCHMARK_SYMBOL = "^QMX"


# -- helpers ------------------------------------------------------------------
def _ctx(spark: SparkSession, source_dir: str, run_id: int | None) -> tuple[Landing, RunInfo]:
    landing = Landing(spark, source_dir)
    return landing, landing.run(run_id)


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.fresh(spark)


def staged_of_run(landing: Landing, run: RunInfo) -> DataFrame:
    """Staged bars of one run: its raw bars cleaned and stamped with the run time."""
    return stage(ing.run_bars(landing, run.run_id), run.run_ts)


def _compact(landing: Landing, run: RunInfo, extra=None) -> DataFrame:
    return ind.indicator_compact(staged_of_run(landing, run), extra)


# -- landing and ingest ---------------------------------------------------------
def normalize_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of every run as a typed bar record."""
    return quotes.normalize_bars(Landing(spark, source_dir).quote_landing)


def symbol_universe(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Requested items of each batch of run R (default: latest): ``batch_id, position, symbol``."""
    landing, run = _ctx(spark, source_dir, run_id)
    return universe(landing.symbol_batches, run.run_id)


def source_retry_isolation(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Per requested ``(batch_id, symbol)`` of run R: tries, loaded or skipped, and bars landed."""
    landing, run = _ctx(spark, source_dir, run_id)
    return att.request_status(landing.attempts_of_run(run.run_id), landing.landing_of_run(run.run_id))


def fetch_failures(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Requests of run R that ended without data, with the last outcome and the whole message."""
    landing, run = _ctx(spark, source_dir, run_id)
    return att.fetch_failures(landing.attempts_of_run(run.run_id))


def source_symbol_history(
    spark: SparkSession,
    source_dir: str,
    run_id: int | None = None,
    symbols: Iterable[str] | None = None,
    period: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """The offline quote source: each symbol's trailing period of daily bars as delivered in run R."""
    landing, run = _ctx(spark, source_dir, run_id)
    return quotes.source_symbol_history(
        landing.landing_of_run(run.run_id),
        landing.attempts_of_run(run.run_id),
        as_of=as_of or run.run_date,
        period_days=parse_period_days(period or run.period),
        symbols=symbols,
    )


def landing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load run, landed rows by kind of defect (a row may count under several)."""
    q = Landing(spark, source_dir).quote_landing
    bad = None
    for c in ("open", "high", "low", "close"):
        e = nan_to_null(c).isNull() | (F.col(c) <= 0)
        bad = e if bad is None else bad | e
    ts = F.col("bar_ts")
    counts = q.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("symbol").cast("long").alias("symbols"),
        F.count_if(ts.isNull()).cast("long").alias("null_ts"),
        F.count_if(ts.isNotNull() & (ts != F.date_trunc("day", ts))).cast("long").alias("timed_ts"),
        F.count_if(bad).cast("long").alias("bad_price"),
        F.count_if(F.col("high") < F.col("low")).cast("long").alias("inverted"),
        F.count_if(F.col("volume").isNull() | (F.col("volume") < 0)).cast("long").alias("bad_volume"),
    )
    repeated = (
        q.filter(ts.isNotNull())
        .groupBy("run_id", "symbol", F.to_date(ts).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).cast("long").alias("repeated_keys"))
    )
    return counts.join(repeated, "run_id", "left").select(
        "run_id", "rows", "symbols", "null_ts", "timed_ts", "bad_price", "inverted", "bad_volume",
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
    )


def run_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per load run: what was requested, how the service answered and
    how many bars reached the raw and staged tables.

    ``requested_items`` counts kept list items (repeats included) and
    ``requested_symbols`` distinct item texts; ``requests``, ``retried``,
    ``loaded`` and ``skipped`` count distinct ``(batch_id, symbol)`` requests
    (retried: a second attempt was made; loaded: some attempt answered ok);
    ``attempts`` counts attempt rows; ``raw_rows``, ``staged_rows`` and
    ``rejected_rows`` count the run's raw bars, those staging keeps and those
    it drops. Every part is grouped per run before the small per-run results
    are joined.
    """
    landing = Landing(spark, source_dir)
    runs = landing.load_runs.select("run_id")
    items = universe(landing.symbol_batches).join(
        landing.symbol_batches.select("batch_id", "run_id"), "batch_id"
    ).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested_items"), F.countDistinct("symbol").alias("requested_symbols")
    )
    per_request = (
        landing.fetch_attempts.join(landing.symbol_batches.select("batch_id", "run_id"), "batch_id")
        .groupBy("run_id", "batch_id", "symbol")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("attempt").alias("top"),
            F.max((F.col("outcome") == "ok").cast("int")).alias("ok"),
        )
    )
    requests = per_request.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("n").alias("attempts"),
        F.count_if(F.col("top") > 1).alias("retried"),
        F.count_if(F.col("ok") == 1).alias("loaded"),
        F.count_if(F.col("ok") == 0).alias("skipped"),
    )
    bars = ing.all_run_bars(landing).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(clean_bar_condition(), F.lit(False))).alias("staged_rows"),
    )
    out = runs.join(items, "run_id", "left").join(requests, "run_id", "left").join(bars, "run_id", "left")
    counts = ["requested_items", "requested_symbols", "requests", "attempts", "retried", "loaded", "skipped",
              "raw_rows", "staged_rows"]
    out = out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return out.withColumn("rejected_rows", F.col("raw_rows") - F.col("staged_rows"))


def ingest_run(
    spark: SparkSession,
    source_dir: str,
    run_id: int | None = None,
    allow_empty: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load one run's raw table (full replacement) and return it."""
    landing, run = _ctx(spark, source_dir, run_id)
    return ing.ingest_run(_wh(spark, warehouse), landing, run.run_id, allow_empty=allow_empty)


def ingest_report(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Load report of run R: rows, attempts and status per requested symbol, plus a total row."""
    landing, run = _ctx(spark, source_dir, run_id)
    return ing.ingest_report(landing, run.run_id)


def load_full_refresh(
    spark: SparkSession, source_dir: str, run_id: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load run R-1, then run R; only run R's rows remain."""
    landing, run = _ctx(spark, source_dir, run_id)
    wh = _wh(spark, warehouse)
    if run.run_id > 1:
        ing.ingest_run(wh, landing, run.run_id - 1, allow_empty=True)
    return ing.ingest_run(wh, landing, run.run_id, allow_empty=True)


def raw_backfill(
    spark: SparkSession, source_dir: str, run_ids: Iterable[int] | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Raw bars of all runs in one table, one folder per run; with ``run_ids`` only those are rebuilt."""
    return ing.raw_backfill(_wh(spark, warehouse), Landing(spark, source_dir), run_ids)


# -- staging and indicators ---------------------------------------------------------
def staged_bars(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Run R's raw bars after cleaning, with daily range, same-day return and load time."""
    landing, run = _ctx(spark, source_dir, run_id)
    return staged_of_run(landing, run)


def rejected_bars(spark: SparkSession, source_dir: str, run_id: int | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """The raw rows staging drops, written beside the staged bars."""
    landing, run = _ctx(spark, source_dir, run_id)
    wh = _wh(spark, warehouse)
    return wh.publish(rejected_rows(ing.run_bars(landing, run.run_id)), "staging", "stg_rejected_bars")


def symbol_bars(spark: SparkSession, source_dir: str, run_id: int | None = None,
                symbol: str = BENCHMARK_SYMBOL) -> DataFrame:
    """All staged bars of one symbol (default: the benchmark), matched exactly."""
    landing, run = _ctx(spark, source_dir, run_id)
    return rows_equal(staged_of_run(landing, run), "symbol", symbol)


def moving_averages(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Trailing 7/20/50/200-row means, 20-row mean volume, plain-mean EMA columns and MACD."""
    landing, run = _ctx(spark, source_dir, run_id)
    return ind.moving_averages(staged_of_run(landing, run), run.run_ts)


def rsi(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """The 14-row RSI from simple means of gains and losses, with its label, for every staged bar."""
    landing, run = _ctx(spark, source_dir, run_id)
    return ind.rsi(staged_of_run(landing, run), run.run_ts)


def technical_indicators(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """The flagship table: every staged bar with averages, MACD, RSI and the three labels."""
    landing, run = _ctx(spark, source_dir, run_id)
    return ind.technical_indicators(staged_of_run(landing, run), run.run_ts)


def technical_indicators_joined(spark: SparkSession, source_dir: str, run_id: int | None = None,
                                warehouse: Warehouse | None = None) -> DataFrame:
    """The combined table built from the stored averages and RSI tables."""
    landing, run = _ctx(spark, source_dir, run_id)
    wh = _wh(spark, warehouse)
    ing.ingest_run(wh, landing, run.run_id, allow_empty=True)
    rf.refresh(wh, run.run_ts, models=["staging", "moving_averages", "rsi"])
    return ind.technical_indicators_joined(
        wh.read(*rf.STAGING), wh.read(*rf.MOVING_AVERAGES), wh.read(*rf.RSI), run.run_ts
    )


def extreme_signals(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """RSI rows labelled Overbought or Oversold - the source of the signal history."""
    return signals.extreme_signals(rsi(spark, source_dir, run_id))


def signal_feed(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """All Overbought and Oversold rows across symbols, newest day first."""
    return signals.signal_feed(rsi(spark, source_dir, run_id))


def latest_moving_averages(spark: SparkSession, source_dir: str, run_id: int | None = None,
                           symbol: str = BENCHMARK_SYMBOL, n: int = 10) -> DataFrame:
    """A symbol's newest ``n`` rows of close, short and long means and MACD."""
    landing, run = _ctx(spark, source_dir, run_id)
    staged = staged_of_run(landing, run).filter(F.col("symbol") == F.lit(symbol))
    compact = ind.indicator_compact(staged)
    return signals.newest_rows(compact, n, ["symbol", "date", "close", "sma_7", "sma_20", "sma_50", "macd"]).orderBy("rank")


def latest_indicators(spark: SparkSession, source_dir: str, run_id: int | None = None,
                      symbol: str = BENCHMARK_SYMBOL, n: int = 20) -> DataFrame:
    """A symbol's newest ``n`` indicator rows with RSI and the three labels."""
    landing, run = _ctx(spark, source_dir, run_id)
    staged = staged_of_run(landing, run).filter(F.col("symbol") == F.lit(symbol))
    compact = signals.labelled(ind.indicator_compact(staged))
    return signals.newest_rows(
        compact, n, ["symbol", "date", "close", "sma_20", "rsi_14", "rsi_signal", "trend_signal", "volume_signal"]
    ).orderBy("rank")


def latest_signal_per_symbol(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Each symbol's newest indicator row with its RSI, trend and volume labels."""
    landing, run = _ctx(spark, source_dir, run_id)
    compact = signals.labelled(_compact(landing, run))
    return signals.latest_per_symbol(
        compact,
        ["symbol", "date", "close", "sma_20", "macd", "rsi_14", "rsi_signal", "trend_signal", "volume_signal"],
    )


def preview(spark: SparkSession, source_dir: str, run_id: int | None = None, n: int = 10,
            warehouse: Warehouse | None = None) -> DataFrame:
    """A few rows of the indicator table (which rows is left to Spark): of the
    one published in ``warehouse``, else computed for run R."""
    table = warehouse.read(*rf.INDICATORS) if warehouse else technical_indicators(spark, source_dir, run_id)
    return table.limit(n)


def sort_symbol_date(spark: SparkSession, source_dir: str, run_id: int | None = None,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """The indicator table in symbol, date (then bar) order, stored in that
    order. Copies of a bar are expanded before the sort, whose key ends in
    their chunk number, so that a bar with many copies spreads over tasks."""
    landing, run = _ctx(spark, source_dir, run_id)
    compact = signals.labelled(_compact(landing, run))
    copies = expand_copies(compact, keep_chunk=True)
    ordered = copies.orderBy(F.col("symbol").asc_nulls_first(), position().asc_nulls_first(), CHUNK)
    rows = ordered.withColumn("created_at", run_timestamp(run.run_ts)).select(*INDICATOR_COLUMNS)
    wh = _wh(spark, warehouse)
    wh.publish(rows, *rf.INDICATORS)
    return rows


def volume_heatmap(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Per symbol and weekday, the mean of volume relative to its 20-row mean."""
    return studies.volume_heatmap(technical_indicators(spark, source_dir, run_id))


# -- studies ----------------------------------------------------------------------------
def true_ema_macd(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Exponentially weighted 12- and 26-row averages of close and their difference."""
    return studies.true_ema_macd(staged_bars(spark, source_dir, run_id))


def bollinger_bands(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """20-row mean close with bands two population standard deviations away."""
    return studies.bollinger_bands(staged_bars(spark, source_dir, run_id))


def vwap(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """20-row volume-weighted average close (NULL when no volume traded)."""
    return studies.vwap(staged_bars(spark, source_dir, run_id))


def support_resistance(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """20-row lowest low (support) and highest high (resistance)."""
    return studies.support_resistance(staged_bars(spark, source_dir, run_id))


def chart_overlays(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Price-chart overlays per bar: close, 20/50-row means, Bollinger bands, VWAP."""
    return studies.chart_overlays(staged_bars(spark, source_dir, run_id))


def weekly_summary(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Weekly bars per symbol (weeks start on Monday) from the daily staged bars."""
    return studies.weekly_summary(staged_bars(spark, source_dir, run_id))


def symbol_statistics(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Per symbol: date span, row count, close range and mean, return mean and spread, volume."""
    return studies.symbol_statistics(staged_bars(spark, source_dir, run_id))


def return_quantiles_approx(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each symbol's same-day return."""
    return studies.return_quantiles_approx(staged_bars(spark, source_dir, run_id))


def intraday_rollup(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Landed bars with times of day rolled up to one bar per symbol and calendar day."""
    landing, run = _ctx(spark, source_dir, run_id)
    return studies.intraday_rollup(landing.landing_of_run(run.run_id))


def signal_episodes(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Each maximal run of Overbought or Oversold rows per symbol, with entry and exit."""
    landing, run = _ctx(spark, source_dir, run_id)
    return signals.episodes(_compact(landing, run, signals.add_episode_windows))


def signal_frequency(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Per symbol and extreme label: episode count, rows in them, mean and longest."""
    return signals.signal_frequency(signal_episodes(spark, source_dir, run_id))


def returns_after_signal(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Backtest: mean 1-, 5- and 10-row forward return after each extreme label."""
    landing, run = _ctx(spark, source_dir, run_id)
    return signals.returns_after_signal(_compact(landing, run, signals.add_forward_returns))


# -- checks -------------------------------------------------------------------------------
def _raw_and_staged(landing: Landing, run: RunInfo) -> tuple[DataFrame, DataFrame]:
    raw = ing.run_bars(landing, run.run_id)
    return raw, stage(raw, run.run_ts)


def check_suite(spark: SparkSession, source_dir: str, run_id: int | None = None,
                table_name: str | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the declared checks, write the report and return it. The run ends
    with ``ChecksFailed`` (carrying the report) when a check fails; this job
    returns the written report in that case."""
    landing, run = _ctx(spark, source_dir, run_id)
    raw, staged = _raw_and_staged(landing, run)
    try:
        return rf.run_checks(_wh(spark, warehouse), raw, staged, table_name)
    except quality.ChecksFailed as failed:
        return failed.report


def check_not_null(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """NULL counts of the declared not-null columns of the raw and staged bars."""
    landing, run = _ctx(spark, source_dir, run_id)
    raw, staged = _raw_and_staged(landing, run)
    (rn, rc), (sn, sc) = list(rf.NOT_NULL.items())
    return quality.not_null_report(raw, rn, rc).unionByName(quality.not_null_report(staged, sn, sc))


def check_primary_key(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Repeated or incomplete ``(symbol, date)`` keys of the raw bars, with their counts."""
    landing, run = _ctx(spark, source_dir, run_id)
    return quality.primary_key_violations(ing.run_bars(landing, run.run_id))


def row_count_gate(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Count the raw rows; raise ``EmptyTableError`` when there are none."""
    landing, run = _ctx(spark, source_dir, run_id)
    raw = ing.run_bars(landing, run.run_id)
    quality.require_rows(raw)
    return quality.row_count(raw)


def freshness_check(spark: SparkSession, source_dir: str, run_id: int | None = None,
                    max_days: int = 4, raise_on_stale: bool = False) -> DataFrame:
    """Per requested symbol, its newest usable bar and whether it is stale."""
    landing, run = _ctx(spark, source_dir, run_id)
    requested = universe(landing.symbol_batches, run.run_id).select("symbol").distinct()
    latest = staged_of_run(landing, run).groupBy("symbol").agg(F.max("date").alias("latest_date"))
    behind = F.datediff(F.lit(run.run_date).cast("date"), F.col("latest_date"))
    out = requested.join(latest, "symbol", "left").select(
        "symbol", "latest_date", behind.cast("int").alias("days_behind"),
        (F.col("latest_date").isNull() | (behind > F.lit(max_days))).alias("stale"),
    )
    if raise_on_stale:
        n = out.filter("stale").limit(1).count()
        if n:
            raise RuntimeError(f"stale symbols in run {run.run_id} (more than {max_days} days behind)")
    return out


# -- history ------------------------------------------------------------------------------
def staged_of_runs(landing: Landing, run_ids: list[int]) -> DataFrame:
    """Staged bars of several runs in one pass, tagged with ``run_id`` and
    stamped with each run's own timestamp. ``load_runs`` has one small row
    per run, so it is broadcast."""
    raw = ing.all_run_bars(landing, run_ids)
    runs = F.broadcast(landing.load_runs.select("run_id", F.col("run_ts").cast("timestamp_ntz").alias("_ts")))
    tagged = raw.join(runs, "run_id").filter(clean_bar_condition())
    return tagged.select(
        "run_id", *RAW_COLUMNS, daily_range().alias("daily_range"),
        daily_return_pct().alias("daily_return_pct"), F.col("_ts").alias("loaded_at"),
    )


def _merge_runs(table, landing: Landing, upto: int, source_of) -> None:
    """Merge runs 1..upto in order, one merge per run (the daily path). All
    runs' sources are computed in one pass and written once, partitioned by
    run; each merge reads its run."""
    runs = [r for r in landing.runs() if r.run_id <= upto]
    if not runs:
        return
    wh = table.wh
    sources = source_of(staged_of_runs(landing, [r.run_id for r in runs]))
    path = wh.write_files(sources, "work", table.name + "_sources", partition_by=("run_id",))
    stored = wh.spark.read.schema(sources.schema).parquet(path)
    for r in runs:
        table.merge(stored.filter(F.col("run_id") == r.run_id).drop("run_id"), r.run_ts)


def _rebuild_runs(table, landing: Landing, upto: int, source_of) -> None:
    """Build the history of runs 1..upto in one pass (same result as merging
    them in order): the versions are islands of consecutive runs in which a
    key is present with unchanged tracked columns."""
    runs = [r for r in landing.runs() if r.run_id <= upto]
    if not runs:
        return
    spark = table.spark
    run_rows = [(r.run_id, r.run_ts, i + 1) for i, r in enumerate(runs)]
    runs_df = spark.createDataFrame(run_rows, "run_id bigint, run_ts string, ordinal int").select(
        "run_id", F.col("run_ts").cast("timestamp_ntz").alias("run_ts"), "ordinal"
    )
    sources = source_of(staged_of_runs(landing, [r.run_id for r in runs]))
    table.replace(rebuild_versions(sources, runs_df, table.key, table.tracked), runs[-1].run_ts)


def _price_sources(staged: DataFrame) -> DataFrame:
    return rf.price_history_source(staged, by=("run_id",))


def _signal_sources(staged: DataFrame) -> DataFrame:
    compact = ind.indicator_compact(staged, by=("run_id",))
    return signals.signal_source(compact, by=("run_id",))


def build_price_history(spark: SparkSession, source_dir: str, run_id: int | None = None,
                        warehouse: Warehouse | None = None, sequential: bool = False) -> Warehouse:
    """The price history after merging the staged bars of runs 1..R in run
    order: rebuilt in one pass, or with ``sequential`` one merge per run."""
    landing, run = _ctx(spark, source_dir, run_id)
    wh = _wh(spark, warehouse)
    build = _merge_runs if sequential else _rebuild_runs
    build(rf.price_history_table(wh), landing, run.run_id, _price_sources)
    return wh


# The jobs below work on a stored history: with ``warehouse``, they take the
# one that daily refreshes left there, whatever ``run_id`` says, and land no
# data. Without it they first build the history of runs 1..R.


def price_history(spark: SparkSession, source_dir: str, run_id: int | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Type-2 history of the staged bars over runs 1..R, tracking close, volume, high and low."""
    wh = warehouse or build_price_history(spark, source_dir, run_id)
    return rf.price_history_table(wh).read()


def rsi_signal_history(spark: SparkSession, source_dir: str, run_id: int | None = None,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Type-2 history of the Overbought/Oversold RSI rows over runs 1..R."""
    if warehouse:
        return rf.signal_history_table(warehouse).read()
    landing, run = _ctx(spark, source_dir, run_id)
    table = rf.signal_history_table(Warehouse.fresh(spark))
    _rebuild_runs(table, landing, run.run_id, _signal_sources)
    return table.read()


def bar_changes(spark: SparkSession, source_dir: str, run_id: int | None = None,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Inserts, updates and deletes each merge applied, per run and key."""
    landing = Landing(spark, source_dir)
    hist = price_history(spark, source_dir, run_id, warehouse)
    runs = landing.load_runs.select("run_id", F.col("run_ts").alias("t"))
    # load_runs holds one row per scheduled run: a small, fixed-size side.
    return history_changes(hist).join(F.broadcast(runs), "t").select(
        "run_id", "symbol", "date", "change", "old_close", "new_close"
    )


def signal_changes(spark: SparkSession, source_dir: str, run_id: int | None = None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Per run and symbol-day, how the RSI signal history changed: a signal
    that appeared ('insert'), moved to another RSI value or label ('update')
    or stopped being extreme ('delete'), with the old and new RSI and label."""
    landing = Landing(spark, source_dir)
    hist = rsi_signal_history(spark, source_dir, run_id, warehouse)
    runs = landing.load_runs.select("run_id", F.col("run_ts").alias("t"))
    # load_runs holds one row per scheduled run: a small, fixed-size side.
    changes = history_changes(hist, values=("rsi_14", "rsi_signal"))
    return changes.join(F.broadcast(runs), "t").select(
        "run_id", "symbol", "date", "change", "old_rsi_14", "new_rsi_14", "old_rsi_signal", "new_rsi_signal"
    )


def history_current(spark: SparkSession, source_dir: str, run_id: int | None = None,
                    symbol: str | None = None,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """The open versions of the price history, optionally for one symbol."""
    h = price_history(spark, source_dir, run_id, warehouse).filter(F.col("valid_to").isNull())
    return h if symbol is None else h.filter(F.col("symbol") == F.lit(symbol))


def history_closed(spark: SparkSession, source_dir: str, run_id: int | None = None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Closed price versions with the number of midnights each stayed valid."""
    h = price_history(spark, source_dir, run_id, warehouse).filter(F.col("valid_to").isNotNull())
    return h.select(
        "symbol", "date", "close", "valid_from", "valid_to",
        F.datediff(F.to_date("valid_to"), F.to_date("valid_from")).cast("int").alias("days_valid"),
    ).orderBy("symbol", "date", "valid_from")


def _adjustments(hist: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol", "date").orderBy("valid_from")
    prev = F.lag("close").over(w)
    return hist.select(
        "symbol", "date", "close", prev.alias("previous_close"),
        (F.col("close") - prev).alias("price_adjustment"), "valid_from", "valid_to",
        F.lead("valid_from").over(w).alias("_next_from"),
    )


def price_adjustments(spark: SparkSession, source_dir: str, run_id: int | None = None,
                      symbol: str | None = None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Every price version with the previous version's close and the adjustment from it."""
    h = price_history(spark, source_dir, run_id, warehouse)
    if symbol is not None:
        h = h.filter(F.col("symbol") == F.lit(symbol))
    return _adjustments(h).drop("_next_from")


def revision_patterns(spark: SparkSession, source_dir: str, run_id: int | None = None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Per symbol: revised days, revisions, mean and largest absolute
    adjustment, and deletions (closed versions with no later version)."""
    a = _adjustments(price_history(spark, source_dir, run_id, warehouse))
    adj = F.col("price_adjustment")
    per_day = a.groupBy("symbol", "date").agg(
        F.count(adj).alias("n"),
        F.sum(F.abs(adj)).alias("s"),
        F.max(F.abs(adj)).alias("m"),
        F.count_if(F.col("valid_to").isNotNull() & F.col("_next_from").isNull()).alias("d"),
    )
    return per_day.groupBy("symbol").agg(
        F.count_if(F.col("n") > 0).cast("long").alias("revised_days"),
        F.sum("n").cast("long").alias("revisions"),
        (F.sum("s") / F.nullif(F.sum("n"), F.lit(0))).alias("mean_abs_adjustment"),
        F.max("m").alias("max_abs_adjustment"),
        F.sum("d").cast("long").alias("deletions"),
    )


def signal_status(spark: SparkSession, source_dir: str, run_id: int | None = None,
                  symbol: str | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Every RSI signal version labelled CURRENT (open) or HISTORICAL."""
    h = rsi_signal_history(spark, source_dir, run_id, warehouse)
    if symbol is not None:
        h = h.filter(F.col("symbol") == F.lit(symbol))
    return h.select(
        "symbol", "date", "rsi_14", "rsi_signal", "valid_from", "valid_to",
        F.when(F.col("valid_to").isNull(), F.lit("CURRENT")).otherwise(F.lit("HISTORICAL")).alias("status"),
    )


def history_as_of(spark: SparkSession, source_dir: str, run_id: int | None = None,
                  at: str | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """The version of every symbol-day valid at time ``at`` (default: run 3's time)."""
    landing = Landing(spark, source_dir)
    t = run_timestamp(at or landing.run(3).run_ts)
    h = price_history(spark, source_dir, run_id, warehouse)
    return h.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def archive_cutoff(landing: Landing, now: str | None):
    """``now`` minus one calendar year, same time of day (default ``now``:
    one year after the latest run)."""
    if now is None:
        base = f"timestampadd(YEAR, 1, CAST('{landing.runs()[-1].run_ts}' AS TIMESTAMP_NTZ))"
    else:
        base = f"CAST('{now}' AS TIMESTAMP_NTZ)"
    return F.expr(f"timestampadd(YEAR, -1, {base})")


def history_archive(spark: SparkSession, source_dir: str, run_id: int | None = None, now: str | None = None,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Add the price versions closed before the cutoff to the archive table and return the archive."""
    wh = warehouse or build_price_history(spark, source_dir, run_id)
    old = F.col("valid_to") < archive_cutoff(Landing(spark, source_dir), now)
    return rf.price_history_table(wh, target=rf.PRICE_ARCHIVE).add_closed(rf.price_history_table(wh).read().filter(old))


def history_purge(spark: SparkSession, source_dir: str, run_id: int | None = None, now: str | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Archive as ``history_archive`` does, then remove the archived versions
    from the price history and return it (open versions always stay)."""
    wh = warehouse or build_price_history(spark, source_dir, run_id)
    history_archive(spark, source_dir, run_id, now, wh)
    return rf.price_history_table(wh).rewrite_closed(F.col("valid_to") >= archive_cutoff(Landing(spark, source_dir), now))


REMAINING_TABLES = ("quality", "remaining_tables")


def history_reset(spark: SparkSession, source_dir: str, run_id: int | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Drop both histories, list what remains in ``quality.remaining_tables``,
    and start a new baseline from one merge of run R."""
    landing, run = _ctx(spark, source_dir, run_id)
    wh = warehouse or build_price_history(spark, source_dir, run_id)
    rf.price_history_table(wh).drop()
    rf.signal_history_table(wh).drop()
    wh.publish(wh.list_tables(), *REMAINING_TABLES)
    table = rf.price_history_table(wh)
    table.merge(rf.price_history_source(staged_of_run(landing, run)), run.run_ts)
    return table.read().select(*PRICE_HISTORY_COLUMNS)


def check_unique(spark: SparkSession, source_dir: str, run_id: int | None = None,
                 table: DataFrame | None = None, column: str = "scd_id") -> DataFrame:
    """Values of a column occurring more than once (default: price-history version ids)."""
    df = table if table is not None else price_history(spark, source_dir, run_id)
    return quality.duplicate_values(df, column)


# -- transform job ----------------------------------------------------------------------------
def run_refresh(wh: Warehouse, landing: Landing, run: RunInfo) -> DataFrame:
    """Ingest run R and run the transform job; returns the check report
    (the job's ``ChecksFailed`` is caught after everything was written)."""
    ing.ingest_run(wh, landing, run.run_id, allow_empty=True)
    try:
        return rf.refresh(wh, run.run_ts).report
    except quality.ChecksFailed as failed:
        return failed.report


def refresh_run(spark: SparkSession, source_dir: str, run_id: int | None = None,
                warehouse: Warehouse | None = None) -> DataFrame:
    """The transform job for run R after the refreshes of runs 1..R-1;
    returns run R's check report.

    The earlier refreshes matter only through the histories they left (every
    other table is rebuilt whole by run R), so those histories are rebuilt in
    one pass over runs 1..R-1 and then run R is ingested and refreshed, which
    merges it into both histories.
    """
    landing, run = _ctx(spark, source_dir, run_id)
    wh = _wh(spark, warehouse)
    earlier = [r.run_id for r in landing.runs() if r.run_id < run.run_id]
    if earlier:
        buckets = rf.history_buckets(wh)
        _rebuild_runs(rf.price_history_table(wh, buckets), landing, earlier[-1], _price_sources)
        _rebuild_runs(rf.signal_history_table(wh, buckets), landing, earlier[-1], _signal_sources)
    return run_refresh(wh, landing, run)


PUBLISHED_MODELS = (
    (ing.RAW_LAYER, ing.RAW_TABLE), rf.STAGING, rf.MOVING_AVERAGES, rf.RSI, rf.INDICATORS, rf.PRICE_SNAPSHOT, rf.SIGNAL_SNAPSHOT
)


def publish_layers(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """After the transform job: each published model with its layer, kind and row count."""
    wh = Warehouse.fresh(spark)
    refresh_run(spark, source_dir, run_id, warehouse=wh)
    kinds = {(r.layer, r.name): r.kind for r in wh.list_tables().collect()}
    parts = [
        wh.read(layer, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit(kinds[layer, name]).alias("kind"),
            F.col("n_rows").cast("long"),
        )
        for layer, name in PUBLISHED_MODELS
    ]
    return union_all(*parts)


def staging_view(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Define the staging view over run R-1's raw table, replace the raw
    table with run R and read the view: it shows run R."""
    landing, run = _ctx(spark, source_dir, run_id)
    wh = Warehouse.fresh(spark)
    ing.ingest_run(wh, landing, run.run_id - 1, allow_empty=True)
    rf.refresh(wh, run.run_ts, models=["staging"])
    ing.ingest_run(wh, landing, run.run_id, allow_empty=True)
    return wh.read(*rf.STAGING)


def copy_layer(spark: SparkSession, source_dir: str, run_id: int | None = None,
               source_layer: str = "analytics", target_layer: str = "analytics_copy") -> DataFrame:
    """After the transform job, copy every table of one layer into another; returns the copies' row counts."""
    wh = Warehouse.fresh(spark)
    refresh_run(spark, source_dir, run_id, warehouse=wh)
    return wh.copy_layer(source_layer, target_layer)


# -- expected-result SQL -----------------------------------------------------------
# DuckDB SQL over the landing tables registered as views under their names,
# stating what the jobs above return for the latest run. Tests compare each
# job with its statement.
_STAGED_WITH = "WITH " + RAW_BARS_OF_LATEST_RUN_CTES + "," + STAGED_CTE
_INDICATORS_WITH = _STAGED_WITH + "," + INDICATOR_CTES

STAGED_BARS_SQL = _STAGED_WITH + "SELECT * FROM staged"

REJECTED_BARS_SQL = "WITH " + RAW_BARS_OF_LATEST_RUN_CTES + "," + REJECTED_CTE + "SELECT * FROM rejected"

SYMBOL_BARS_SQL = _STAGED_WITH + "SELECT * FROM staged WHERE symbol = '^QMX'"

MOVING_AVERAGES_SQL = _INDICATORS_WITH + """
SELECT symbol, date, close, volume, daily_return_pct, sma_7, sma_20, sma_50, sma_200, avg_volume_20,
       ema_12, ema_26, macd, (SELECT run_ts FROM run) AS transformed_at
FROM labelled
"""

RSI_SQL = _INDICATORS_WITH + """
SELECT symbol, date, close, price_change, rsi_14, rsi_signal, (SELECT run_ts FROM run) AS transformed_at
FROM labelled WHERE rsi_14 IS NOT NULL
"""

TECHNICAL_INDICATORS_SQL = _INDICATORS_WITH + """
SELECT symbol, date, open, high, low, close, volume, daily_range, daily_return_pct,
       sma_7, sma_20, sma_50, sma_200, ema_12, ema_26, macd, avg_volume_20, rsi_14,
       rsi_signal, trend_signal, volume_signal, (SELECT run_ts FROM run) AS created_at
FROM labelled
"""

EXTREME_SIGNALS_SQL = _INDICATORS_WITH + """
SELECT symbol, date, close, price_change, rsi_14, rsi_signal FROM labelled
WHERE rsi_signal IN ('Overbought', 'Oversold')
"""

SIGNAL_FEED_SQL = _INDICATORS_WITH + """
SELECT symbol, date, close, rsi_14, rsi_signal FROM labelled
WHERE rsi_signal IN ('Overbought', 'Oversold') ORDER BY date DESC
"""

LATEST_SIGNAL_PER_SYMBOL_SQL = _INDICATORS_WITH + """
SELECT symbol, date, close, sma_20, macd, rsi_14, rsi_signal, trend_signal, volume_signal
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC, close DESC, open DESC,
             high DESC, low DESC, volume DESC, rn DESC) AS k FROM labelled)
WHERE k = 1
"""

VOLUME_HEATMAP_SQL = _INDICATORS_WITH + """
SELECT symbol,
       avg(CASE WHEN avg_volume_20 <> 0 AND isodow(date) = 1 THEN volume / avg_volume_20 END) AS mon,
       avg(CASE WHEN avg_volume_20 <> 0 AND isodow(date) = 2 THEN volume / avg_volume_20 END) AS tue,
       avg(CASE WHEN avg_volume_20 <> 0 AND isodow(date) = 3 THEN volume / avg_volume_20 END) AS wed,
       avg(CASE WHEN avg_volume_20 <> 0 AND isodow(date) = 4 THEN volume / avg_volume_20 END) AS thu,
       avg(CASE WHEN avg_volume_20 <> 0 AND isodow(date) = 5 THEN volume / avg_volume_20 END) AS fri
FROM labelled GROUP BY symbol
"""

BOLLINGER_BANDS_SQL = _STAGED_WITH + """,
w AS (
    SELECT symbol, date, close,
           avg(close) OVER f AS bb_middle,
           sqrt(list_aggregate(list(close) OVER f, 'var_pop')) AS sd
    FROM staged
    WINDOW f AS (PARTITION BY symbol ORDER BY date, close, open, high, low, volume
                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, close, bb_middle, bb_middle + 2 * sd AS bb_upper, bb_middle - 2 * sd AS bb_lower FROM w
"""

CHART_OVERLAYS_SQL = _STAGED_WITH + """,
w AS (
    SELECT symbol, date, close,
           avg(close) OVER f20 AS sma_20, avg(close) OVER f50 AS sma_50,
           sqrt(list_aggregate(list(close) OVER f20, 'var_pop')) AS sd,
           sum(close * volume) OVER f20 AS pv, sum(volume) OVER f20 AS v
    FROM staged
    WINDOW f20 AS (PARTITION BY symbol ORDER BY date, close, open, high, low, volume
                   ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           f50 AS (PARTITION BY symbol ORDER BY date, close, open, high, low, volume
                   ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, close, sma_20, sma_50, sma_20 + 2 * sd AS bb_upper, sma_20 - 2 * sd AS bb_lower,
       CASE WHEN v = 0 THEN NULL ELSE pv / v END AS vwap_20
FROM w
"""

VWAP_SQL = _STAGED_WITH + """,
w AS (
    SELECT symbol, date, close, volume,
           sum(close * volume) OVER f AS pv, sum(volume) OVER f AS v
    FROM staged
    WINDOW f AS (PARTITION BY symbol ORDER BY date, close, open, high, low, volume
                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, close, volume, CASE WHEN v = 0 THEN NULL ELSE pv / v END AS vwap_20 FROM w
"""

SUPPORT_RESISTANCE_SQL = _STAGED_WITH + """
SELECT symbol, date, low, high,
       min(low) OVER f AS support_20, max(high) OVER f AS resistance_20
FROM staged
WINDOW f AS (PARTITION BY symbol ORDER BY date, close, open, high, low, volume
             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

WEEKLY_SUMMARY_SQL = _STAGED_WITH + """
SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week_start,
       arg_min(open, (date, close, open, high, low, volume)) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, (date, close, open, high, low, volume)) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM staged GROUP BY ALL
"""

SYMBOL_STATISTICS_SQL = _STAGED_WITH + """
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       min(close) AS min_close, max(close) AS max_close, avg(close) AS mean_close,
       avg(daily_return_pct) AS mean_return_pct, stddev_samp(daily_return_pct) AS sd_return_pct,
       sum(volume) AS total_volume
FROM staged GROUP BY symbol
"""

CHECK_PRIMARY_KEY_SQL = "WITH " + RAW_BARS_OF_LATEST_RUN_CTES + """
SELECT symbol, date, count(*) AS occurrences FROM raw GROUP BY symbol, date
HAVING count(*) > 1 OR symbol IS NULL OR date IS NULL
"""

CHECK_NOT_NULL_SQL = _STAGED_WITH + """
SELECT 'raw.stock_prices' AS table_name, 'symbol' AS column_name, 'not_null' AS check_name,
       count(*) FILTER (WHERE symbol IS NULL) AS failures, count(*) FILTER (WHERE symbol IS NULL) = 0 AS passed FROM raw
UNION ALL SELECT 'raw.stock_prices', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL),
       count(*) FILTER (WHERE date IS NULL) = 0 FROM raw
UNION ALL SELECT 'staging.stg_stock_prices', 'symbol', 'not_null', count(*) FILTER (WHERE symbol IS NULL),
       count(*) FILTER (WHERE symbol IS NULL) = 0 FROM staged
UNION ALL SELECT 'staging.stg_stock_prices', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL),
       count(*) FILTER (WHERE date IS NULL) = 0 FROM staged
UNION ALL SELECT 'staging.stg_stock_prices', 'close', 'not_null', count(*) FILTER (WHERE close IS NULL),
       count(*) FILTER (WHERE close IS NULL) = 0 FROM staged
"""

ROW_COUNT_GATE_SQL = "WITH " + RAW_BARS_OF_LATEST_RUN_CTES + "SELECT count(*) AS n_rows FROM raw"

FRESHNESS_CHECK_SQL = _STAGED_WITH + """,
items AS (
    SELECT DISTINCT trim(x, ' ') AS symbol
    FROM symbol_batches b, unnest(string_split(b.symbol_list, ',')) AS t(x)
    WHERE b.run_id = (SELECT run_id FROM run) AND trim(x, ' ') <> ''
),
latest AS (SELECT symbol, max(date) AS latest_date FROM staged GROUP BY symbol)
SELECT i.symbol, l.latest_date,
       CAST(datediff('day', l.latest_date, (SELECT run_date FROM run)) AS INTEGER) AS days_behind,
       l.latest_date IS NULL OR datediff('day', l.latest_date, (SELECT run_date FROM run)) > 4 AS stale
FROM items i LEFT JOIN latest l ON l.symbol = i.symbol
"""

SYMBOL_UNIVERSE_SQL = """
SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY pos) AS INTEGER) AS position, symbol
FROM (
    SELECT b.batch_id, p.pos, trim(string_split(b.symbol_list, ',')[p.pos], ' ') AS symbol
    FROM symbol_batches b,
         LATERAL (SELECT unnest(range(1, len(string_split(b.symbol_list, ',')) + 1)) AS pos) p
    WHERE b.run_id = (SELECT max(run_id) FROM load_runs)
)
WHERE symbol <> ''
"""

_RUN_ATTEMPTS = """
ra AS (
    SELECT f.* FROM fetch_attempts f
    WHERE f.batch_id IN (SELECT batch_id FROM symbol_batches WHERE run_id = (SELECT max(run_id) FROM load_runs))
)
"""

SOURCE_RETRY_ISOLATION_SQL = "WITH " + _RUN_ATTEMPTS + """,
pairs AS (
    SELECT batch_id, symbol, CAST(max(attempt) AS INTEGER) AS attempts, bool_or(outcome = 'ok') AS ok
    FROM ra GROUP BY batch_id, symbol
),
bars AS (
    SELECT q.batch_id, q.symbol, count(*) AS bars FROM quote_landing q
    WHERE EXISTS (SELECT 1 FROM ra WHERE ra.batch_id = q.batch_id AND ra.symbol = q.symbol
                  AND ra.attempt = q.attempt AND ra.outcome = 'ok')
    GROUP BY q.batch_id, q.symbol
)
SELECT p.batch_id, p.symbol, p.attempts, CASE WHEN p.ok THEN 'loaded' ELSE 'skipped' END AS status,
       CAST(coalesce(b.bars, 0) AS BIGINT) AS bars
FROM pairs p LEFT JOIN bars b ON b.batch_id = p.batch_id AND b.symbol = p.symbol
"""

FETCH_FAILURES_SQL = "WITH " + _RUN_ATTEMPTS + """
SELECT batch_id, symbol, CAST(max(attempt) AS INTEGER) AS attempts,
       arg_max(outcome, (attempt, responded_at)) AS last_outcome,
       arg_max(message, (attempt, responded_at)) AS last_message
FROM ra GROUP BY batch_id, symbol HAVING NOT bool_or(outcome = 'ok')
"""

RUN_HEALTH_SQL = """
WITH items AS (
    SELECT b.run_id, trim(t.x, ' ') AS symbol
    FROM symbol_batches b, unnest(string_split(b.symbol_list, ',')) AS t(x)
    WHERE trim(t.x, ' ') <> ''
),
req AS (
    SELECT b.run_id, f.batch_id, f.symbol, count(*) AS n, max(f.attempt) AS top, bool_or(f.outcome = 'ok') AS ok
    FROM fetch_attempts f JOIN symbol_batches b USING (batch_id)
    GROUP BY ALL
),
bars AS (
    SELECT q.run_id,
           CASE WHEN (lower(CAST(q.open AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.open END AS open,
           CASE WHEN (lower(CAST(q.high AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.high END AS high,
           CASE WHEN (lower(CAST(q.low AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.low END AS low,
           CASE WHEN (lower(CAST(q.close AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.close END AS close,
           CAST(q.volume AS DOUBLE) AS volume, CAST(q.bar_ts AS DATE) AS date
    FROM quote_landing q
    WHERE EXISTS (SELECT 1 FROM fetch_attempts f WHERE f.batch_id = q.batch_id AND f.symbol = q.symbol
                  AND f.attempt = q.attempt AND f.outcome = 'ok')
),
b AS (
    SELECT run_id, count(*) AS raw_rows,
           count(*) FILTER (WHERE coalesce(date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
                                           AND volume >= 0 AND high >= low, false)) AS staged_rows
    FROM bars GROUP BY run_id
),
i AS (SELECT run_id, count(*) AS requested_items, count(DISTINCT symbol) AS requested_symbols FROM items GROUP BY run_id),
r AS (
    SELECT run_id, count(*) AS requests, sum(n) AS attempts, count(*) FILTER (WHERE top > 1) AS retried,
           count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS skipped
    FROM req GROUP BY run_id
)
SELECT l.run_id,
       CAST(coalesce(i.requested_items, 0) AS BIGINT), CAST(coalesce(i.requested_symbols, 0) AS BIGINT),
       CAST(coalesce(r.requests, 0) AS BIGINT), CAST(coalesce(r.attempts, 0) AS BIGINT),
       CAST(coalesce(r.retried, 0) AS BIGINT), CAST(coalesce(r.loaded, 0) AS BIGINT),
       CAST(coalesce(r.skipped, 0) AS BIGINT), CAST(coalesce(b.raw_rows, 0) AS BIGINT),
       CAST(coalesce(b.staged_rows, 0) AS BIGINT),
       CAST(coalesce(b.raw_rows, 0) - coalesce(b.staged_rows, 0) AS BIGINT)
FROM load_runs l LEFT JOIN i USING (run_id) LEFT JOIN r USING (run_id) LEFT JOIN b USING (run_id)
"""

NORMALIZE_BARS_SQL = """
SELECT run_id, batch_id, symbol, CAST(bar_ts AS DATE) AS date,
       CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE open END AS open,
       CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE high END AS high,
       CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE low END AS low,
       CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE close END AS close,
       CAST(volume AS DOUBLE) AS volume
FROM quote_landing
"""

LANDING_PROFILE_SQL = """
WITH rep AS (
    SELECT run_id, count(*) AS repeated_keys FROM (
        SELECT run_id, symbol, CAST(bar_ts AS DATE) FROM quote_landing WHERE bar_ts IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) GROUP BY run_id
)
SELECT q.run_id, count(*) AS rows, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE bar_ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE bar_ts IS NOT NULL AND bar_ts <> date_trunc('day', bar_ts)) AS timed_ts,
       count(*) FILTER (WHERE open IS NULL OR (lower(CAST(open AS VARCHAR)) LIKE '%nan%') OR open <= 0 OR high IS NULL OR (lower(CAST(high AS VARCHAR)) LIKE '%nan%') OR high <= 0
                         OR low IS NULL OR (lower(CAST(low AS VARCHAR)) LIKE '%nan%') OR low <= 0 OR close IS NULL OR (lower(CAST(close AS VARCHAR)) LIKE '%nan%') OR close <= 0) AS bad_price,
       count(*) FILTER (WHERE high < low) AS inverted,
       count(*) FILTER (WHERE volume IS NULL OR volume < 0) AS bad_volume,
       coalesce(max(rep.repeated_keys), 0) AS repeated_keys
FROM quote_landing q LEFT JOIN rep ON rep.run_id = q.run_id
GROUP BY q.run_id
"""

SOURCE_SYMBOL_HISTORY_SQL = "WITH " + _RUN_ATTEMPTS + """,
ok AS (SELECT batch_id, symbol, attempt FROM ra WHERE outcome = 'ok'),
first_batch AS (SELECT symbol, min(batch_id) AS batch_id FROM ok GROUP BY symbol),
run AS (SELECT CAST(run_ts AS DATE) AS as_of, CAST(rtrim(period, 'd') AS INTEGER) AS n
        FROM load_runs WHERE run_id = (SELECT max(run_id) FROM load_runs))
SELECT q.symbol, CAST(q.bar_ts AS DATE) AS date,
       CASE WHEN (lower(CAST(q.open AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.open END AS open,
       CASE WHEN (lower(CAST(q.high AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.high END AS high,
       CASE WHEN (lower(CAST(q.low AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.low END AS low,
       CASE WHEN (lower(CAST(q.close AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.close END AS close,
       CAST(q.volume AS DOUBLE) AS volume
FROM quote_landing q JOIN first_batch fb ON fb.symbol = q.symbol AND fb.batch_id = q.batch_id
WHERE EXISTS (SELECT 1 FROM ok WHERE ok.batch_id = q.batch_id AND ok.symbol = q.symbol AND ok.attempt = q.attempt)
  AND CAST(q.bar_ts AS DATE) <= (SELECT as_of FROM run)
  AND CAST(q.bar_ts AS DATE) > (SELECT as_of FROM run) - (SELECT n FROM run)
"""

INTRADAY_ROLLUP_SQL = """
WITH d AS (
    SELECT DISTINCT symbol, bar_ts,
           CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE open END AS open,
           CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE high END AS high,
           CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE low END AS low,
           CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE close END AS close,
           volume
    FROM quote_landing WHERE run_id = (SELECT max(run_id) FROM load_runs) AND bar_ts IS NOT NULL
),
r AS (
    SELECT *, CAST(bar_ts AS DATE) AS date,
           min(bar_ts) OVER (PARTITION BY symbol, CAST(bar_ts AS DATE)) AS first_ts,
           max(bar_ts) OVER (PARTITION BY symbol, CAST(bar_ts AS DATE)) AS last_ts
    FROM d
)
SELECT symbol, date,
       min(open) FILTER (WHERE bar_ts = first_ts) AS open,
       max(high) AS high, min(low) AS low,
       min(close) FILTER (WHERE bar_ts = last_ts) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars,
       min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM r GROUP BY symbol, date
"""

SIGNAL_EPISODES_SQL = _INDICATORS_WITH + """,
flagged AS (
    SELECT *, CASE WHEN rsi_signal IN ('Overbought', 'Oversold')
                    AND (lag(rsi_signal) OVER o IS NULL OR lag(rsi_signal) OVER o <> rsi_signal)
                   THEN 1 ELSE 0 END AS start
    FROM labelled WINDOW o AS (PARTITION BY symbol ORDER BY date, close, open, high, low, volume, rn)
),
numbered_eps AS (
    SELECT *, sum(start) OVER (PARTITION BY symbol ORDER BY date, close, open, high, low, volume, rn
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
    FROM flagged
)
SELECT symbol, CAST(episode_no AS INTEGER) AS episode_no, min(rsi_signal) AS rsi_signal,
       arg_min(date, (date, close, open, high, low, volume, rn)) AS start_date,
       arg_max(date, (date, close, open, high, low, volume, rn)) AS end_date,
       count(*) AS bars,
       arg_min(close, (date, close, open, high, low, volume, rn)) AS entry_close,
       arg_max(close, (date, close, open, high, low, volume, rn)) AS exit_close
FROM numbered_eps WHERE rsi_signal IN ('Overbought', 'Oversold')
GROUP BY symbol, episode_no
"""

SIGNAL_FREQUENCY_SQL = "WITH eps AS (" + SIGNAL_EPISODES_SQL + """)
SELECT symbol, rsi_signal, count(*) AS episodes, sum(bars) AS bars,
       CAST(sum(bars) AS DOUBLE) / count(*) AS mean_bars, max(bars) AS longest
FROM eps GROUP BY symbol, rsi_signal
"""

RETURNS_AFTER_SIGNAL_SQL = _INDICATORS_WITH + """,
fwd AS (
    SELECT rsi_signal,
           (lead(close, 1) OVER o - close) / close * 100 AS r1,
           (lead(close, 5) OVER o - close) / close * 100 AS r5,
           (lead(close, 10) OVER o - close) / close * 100 AS r10
    FROM labelled WINDOW o AS (PARTITION BY symbol ORDER BY date, close, open, high, low, volume, rn)
)
SELECT rsi_signal, count(*) AS signals, avg(r1) AS mean_ret_1, avg(r5) AS mean_ret_5,
       avg(r10) AS mean_ret_10, count(r10) AS n_ret_10
FROM fwd WHERE rsi_signal IN ('Overbought', 'Oversold') GROUP BY rsi_signal
"""
