"""Market overview, backtests, gaps left by failed downloads, and what lies behind changed prices.

Each job takes a Spark session and the landing folder, like those in
``barlake.plans.jobs``; ``run_id`` is the last run taken into account.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import signals
from barlake.operators.history import history_changes
from barlake.operators.indicators import add_indicator_windows, indicator_compact
from barlake.operators.ordered import position
from barlake.plans import ingest, jobs
from barlake.plans import refresh as rf
from barlake.plans.many_runs import KEY, last_delivered
from barlake.plans.tables import Warehouse
from barlake.schemas import RAW_COLUMNS
from barlake.sources.landing import Landing, RunInfo
from barlake.sources.universe import symbol_universe

CARRIED_BARS = ("raw", "carried_bars")
CAUSES = ("quality", "price_change_causes")
SPLITS = ("analytics", "stock_splits")
#: A rescaled past by at least these factors is a split; smaller ones are corrections.
SPLIT_FACTORS = (0.8, 1.25)
#: An RSI this close to a threshold has reached it.
RSI_MARGIN = 1e-9


def daily_summary(
    spark: SparkSession, source_dir: str, run_id: int | None = None, benchmark: str = jobs.BENCHMARK_SYMBOL
) -> DataFrame:
    """Per trading day: symbols that rose or fell, traded volume, and how many stand in each signal.

    A symbol counts once a day, with its last bar; the benchmark is left out.
    """
    landing = Landing(spark, source_dir)
    staged = jobs.staged_of_run(landing, landing.run(run_id)).where(~F.col("symbol").eqNullSafe(benchmark))
    values = ["daily_return_pct", "volume", "rsi_signal", "trend_signal", "volume_signal"]
    rows = signals.labelled(indicator_compact(staged))
    last = rows.groupBy(*KEY).agg(F.max_by(F.struct(*values), position()).alias("bar")).select("date", "bar.*")
    labels = {
        "overbought": ("rsi_signal", "Overbought"), "oversold": ("rsi_signal", "Oversold"),
        "bullish": ("trend_signal", "Bullish"), "bearish": ("trend_signal", "Bearish"),
        "high_volume": ("volume_signal", "High Volume"),
    }
    return last.groupBy("date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(F.col("daily_return_pct") > 0).alias("gainers"),
        F.count_if(F.col("daily_return_pct") < 0).alias("losers"),
        F.avg("daily_return_pct").alias("mean_return_pct"),
        F.sum("volume").alias("total_volume"),
        *[F.count_if(F.col(c) == label).alias(name) for name, (c, label) in labels.items()],
    )


# -- backtest ---------------------------------------------------------------------------
def threshold_trades(bars: DataFrame, buy_at: Sequence[float], sell_at: Sequence[float]) -> DataFrame:
    """Every purchase of each pair of thresholds, with its sale if there was one.

    ``bars`` has one row per symbol and day with its ``rsi_14``. Orders that a
    row triggers are filled at the next row's open. A symbol holds one position
    at most, so among the rows that reach a threshold only those count that
    follow one of the other side.
    """
    if max(buy_at) + 2 * RSI_MARGIN >= min(sell_at):
        raise ValueError("every threshold to buy at must lie below those to sell at")
    days = Window.partitionBy("symbol").orderBy("date")
    rows = bars.select(
        "symbol", "rsi_14", F.row_number().over(days).alias("row"), F.lead("open").over(days).alias("price"),
        F.lead("date").over(days).alias("next"),
    ).where("next is not null")
    pairs = F.array(*[F.struct(F.lit(float(b)).alias("buy_at"), F.lit(float(s)).alias("sell_at")) for b in buy_at for s in sell_at])
    low = F.col("rsi_14") - RSI_MARGIN
    high = F.col("rsi_14") + RSI_MARGIN
    reached = F.filter(pairs, lambda p: (low <= p["buy_at"]) | (high >= p["sell_at"]))
    rows = rows.withColumn("pair", F.explode(reached)).select("*", "pair.*").withColumn("buys", low <= F.col("buy_at"))
    own = Window.partitionBy("symbol", "buy_at", "sell_at").orderBy("row")
    orders = rows.withColumn("holding", F.coalesce(F.lag("buys").over(own), F.lit(False))).where("buys != holding")
    filled = orders.withColumns({"sale": F.lead("price").over(own), "sale_row": F.lead("row").over(own)})
    return filled.where("buys").select("symbol", "buy_at", "sell_at", "row", "price", "sale_row", "sale")


def threshold_backtest(
    spark: SparkSession, source_dir: str, run_id: int | None = None,
    buy_at: Sequence[float] = (20, 25, 30, 35), sell_at: Sequence[float] = (65, 70, 75, 80),
) -> DataFrame:
    """How each pair of RSI thresholds would have traded: buy oversold, sell overbought, over all symbols."""
    landing = Landing(spark, source_dir)
    bars = rf.price_history_source(jobs.staged_of_run(landing, landing.run(run_id)))
    trades = threshold_trades(add_indicator_windows(bars, Window.partitionBy("symbol").orderBy("date")), buy_at, sell_at)
    found = trades.groupBy("buy_at", "sell_at").agg(
        F.count("sale_row").alias("trades"),
        F.count_if(F.col("sale") > F.col("price")).alias("wins"),
        F.avg((F.col("sale") / F.col("price") - 1) * 100).alias("mean_return_pct"),
        F.avg(F.col("sale_row") - F.col("row")).alias("mean_bars"),
        F.count_if(F.col("sale_row").isNull()).alias("open_positions"),
    )
    pairs = spark.createDataFrame([(float(b), float(s)) for b in buy_at for s in sell_at], "buy_at double, sell_at double")
    return pairs.join(found, ["buy_at", "sell_at"], "left").fillna(0, ["trades", "wins", "open_positions"])


# -- failed downloads ---------------------------------------------------------------------
def _runs_upto(landing: Landing, run_id: int | None) -> list[RunInfo]:
    last = landing.run(run_id).run_id
    return [r for r in landing.runs() if r.run_id <= last]


def _period_starts(spark: SparkSession, runs: list[RunInfo]) -> DataFrame:
    """One row per run with its time ``t`` and the day before its period begins, ``since``."""
    rows = spark.createDataFrame([(r.run_id, r.run_ts, r.period_days) for r in runs], "run_id long, t string, days int")
    t = F.col("t").cast("timestamp_ntz")
    return rows.select("run_id", t.alias("t"), F.date_sub(t.cast("date"), F.col("days")).alias("since"))


def carry_skipped_symbols(
    spark: SparkSession, source_dir: str, run_id: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Bars that requested symbols without any delivery in a run keep from the last run that had some.

    They are published as a table of their own, and the raw table is replaced
    by run R's delivered and carried bars together. Only days within the run's
    own period are carried.
    """
    landing, wh = Landing(spark, source_dir), warehouse or Warehouse.fresh(spark)
    runs = _runs_upto(landing, run_id)
    ids = [r.run_id for r in runs]
    bars = ingest.all_run_bars(landing, ids)
    batches = landing.symbol_batches.where(F.col("run_id").isin(ids))
    asked = symbol_universe(batches).join(batches.select("batch_id", "run_id"), "batch_id")
    held = asked.select("run_id", "symbol", F.lit(False).alias("held")).unionByName(
        bars.select("run_id", "symbol", F.lit(True).alias("held"))
    ).groupBy("run_id", "symbol").agg(F.max("held").alias("held"))
    earlier = Window.partitionBy("symbol").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("held"), F.col("run_id"))).over(earlier)
    skipped = held.withColumn("source_run_id", source).where("not held and source_run_id is not null").drop("held")
    carried = (
        bars.withColumnRenamed("run_id", "source_run_id")
        .join(skipped, ["source_run_id", "symbol"])
        .join(F.broadcast(_period_starts(spark, runs)), "run_id")  # one row per run
        .where("date > since")
        .select(F.col("run_id").cast("long"), F.col("source_run_id").cast("long"), *RAW_COLUMNS)
    )
    carried = wh.publish(carried, *CARRIED_BARS)
    own = carried.where(F.col("run_id") == ids[-1]).select(*RAW_COLUMNS)
    ingest.load_raw(wh, ingest.run_bars(landing, ids[-1]).select(*RAW_COLUMNS).unionByName(own), allow_empty=True)
    return carried


# -- causes of changes ----------------------------------------------------------------------
def explained_changes(history: DataFrame, landing: Landing, runs: list[RunInfo]) -> DataFrame:
    """Each insert, update and delete of the price history with its cause."""
    changes = history_changes(history, values=("close", "high", "low"))
    changes = changes.join(F.broadcast(_period_starts(landing.spark, runs)), "t")  # one row per run
    before = Window.partitionBy("symbol").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    newest = history.groupBy("symbol", F.col("valid_from").alias("t")).agg(F.max("date").alias("newest"))
    newest = newest.select("symbol", "t", F.max("newest").over(before).alias("known_to"))
    delivered = ingest.all_run_bars(landing, [r.run_id for r in runs]).select("run_id", *KEY).distinct()
    with_day = delivered.withColumn("has_day", F.lit(True))
    with_symbol = delivered.select("run_id", "symbol").distinct().withColumn("has_symbol", F.lit(True))
    first = F.min("t").over(Window.partitionBy(*KEY))
    found = (
        changes.withColumn("first", first)
        .join(newest, ["symbol", "t"], "left")
        .join(with_symbol, ["run_id", "symbol"], "left")
        .join(with_day, ["run_id", *KEY], "left")
    )
    same_price = F.lit(True)
    for c in ("close", "high", "low"):
        same_price = same_price & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    inserted = (
        F.when(F.col("known_to").isNull(), "new_symbol").when(F.col("t") > F.col("first"), "returned")
        .when(F.col("date") > F.col("known_to"), "new_day").otherwise("late")
    )
    deleted = (
        F.when(F.col("date") <= F.col("since"), "aged_out").when(F.col("has_symbol").isNull(), "symbol_missing")
        .when(F.col("has_day"), "rejected").otherwise("undelivered")
    )
    cause = (
        F.when(F.col("change") == "insert", inserted).when(F.col("change") == "delete", deleted)
        .when(same_price, "volume").otherwise("price")
    )
    return found.select(F.col("run_id").cast("long"), *KEY, "change", cause.alias("cause"), "old_close", "new_close")


def change_causes(
    spark: SparkSession, source_dir: str, run_id: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """How many changes of the price history had which cause, per run; the single changes are published."""
    landing = Landing(spark, source_dir)
    wh = warehouse or jobs.build_price_history(spark, source_dir, run_id)
    history = rf.price_history_table(wh).read()
    changes = wh.publish(explained_changes(history, landing, _runs_upto(landing, run_id)), *CAUSES)
    return changes.groupBy("run_id", "change", "cause").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("symbol").alias("symbols")
    )


# -- splits -----------------------------------------------------------------------------------
def find_splits(bars: DataFrame) -> DataFrame:
    """``symbol``, ``run_id`` and ``factor`` of each run whose past prices were rescaled since the one before.

    ``bars`` has one row per run, symbol and day. The factor is the median of
    earlier by later close over the days that a symbol's two successive runs share.
    """
    runs = bars.select("symbol", "run_id").distinct()
    runs = runs.withColumn("before", F.lag("run_id").over(Window.partitionBy("symbol").orderBy("run_id")))
    days = Window.partitionBy(*KEY).orderBy("run_id")
    ratios = bars.select(
        "symbol", "run_id", F.lag("run_id").over(days).alias("before"), (F.lag("close").over(days) / F.col("close")).alias("ratio")
    )
    factors = ratios.join(runs, ["symbol", "run_id", "before"]).groupBy("symbol", "run_id").agg(F.median("ratio").alias("factor"))
    return factors.where((F.col("factor") <= SPLIT_FACTORS[0]) | (F.col("factor") >= SPLIT_FACTORS[1]))


def split_adjusted(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Every day ever delivered, on the share basis of the newest run; the splits found are published."""
    splits = warehouse.publish(find_splits(bars), *SPLITS)
    # a symbol has at most one split a run
    own = splits.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("run_id", "factor"))).alias("splits"))
    rows = last_delivered(bars).join(own, "symbol", "left")
    later = F.filter("splits", lambda s: s["run_id"] > F.col("run_id"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda total, s: total * s["factor"]), F.lit(1.0))
    rows = rows.withColumn("split_factor", factor)
    prices = [(F.col(c) / F.col("split_factor")).alias(c) for c in ("open", "high", "low", "close")]
    volume = (F.col("volume") * F.col("split_factor")).alias("volume")
    return rows.select(*KEY, *prices, volume, F.col("run_id").cast("long"), "split_factor")
