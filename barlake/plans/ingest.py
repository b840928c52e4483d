"""The daily ingest job: requested symbols -> delivered frames -> raw table.

Steps: split and trim each batch's symbol list; take the quote service's
answers (at most two tries per item, only errors retried); keep the frames of
ok answers - failed and empty items are skipped while the rest load; give
them the raw table's types; replace the raw table all or nothing; publish the
load report per requested symbol. An empty load is refused unless explicitly
allowed. Nothing passes through the driver.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.relational import conform_columns
from barlake.schemas import RAW_BARS, RAW_COLUMNS, RAW_SYMBOL_MAX_LENGTH
from barlake.sources.landing import Landing
from barlake.sources.quotes import delivered_frames, normalized_columns, raw_bars
from barlake.sources.universe import symbol_universe
from barlake.plans.tables import Warehouse

RAW_LAYER = "raw"
RAW_TABLE = "stock_prices"
BACKFILL_TABLE = "stock_prices_by_run"
LOAD_REPORT = ("quality", "load_report")


def run_bars(landing: Landing, run_id: int) -> DataFrame:
    """The raw bars of one run: every landed row of the run whose request
    attempt ended ok, typed; repeats kept (one copy per requesting batch)."""
    frames = delivered_frames(landing.landing_of_run(run_id), landing.attempts_of_run(run_id))
    return raw_bars(frames)


def all_run_bars(landing: Landing, run_ids: Iterable[int] | None = None) -> DataFrame:
    """Raw bars of many runs in one pass, tagged with ``run_id``."""
    q = landing.quote_landing
    a = landing.fetch_attempts
    if run_ids is not None:
        ids = [int(r) for r in run_ids]
        q = q.filter(F.col("run_id").isin(ids))
        batches = landing.symbol_batches.filter(F.col("run_id").isin(ids)).select("batch_id")
        a = a.join(batches, "batch_id", "left_semi")
    frames = delivered_frames(q, a)
    return frames.select("run_id", "symbol", *normalized_columns())


def enforce_raw_schema(bars: DataFrame) -> DataFrame:
    """The raw table's fixed schema: symbol at most 10 characters (a longer
    one fails the load), date, and five doubles."""
    sym = F.col("symbol")
    checked = F.when(
        F.length(sym) > RAW_SYMBOL_MAX_LENGTH,
        F.raise_error(F.concat(F.lit("symbol longer than 10 characters: "), sym)),
    ).otherwise(sym)
    return conform_columns(bars.withColumn("symbol", checked), RAW_BARS)


def load_raw(warehouse: Warehouse, bars: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Replace the raw table with ``bars`` (never append), all or nothing."""
    return warehouse.publish(enforce_raw_schema(bars), RAW_LAYER, RAW_TABLE, allow_empty=allow_empty)


def ingest_run(
    warehouse: Warehouse, landing: Landing, run_id: int | None = None, allow_empty: bool = False
) -> DataFrame:
    """Run the ingest for one run (default: the latest), publish its load
    report as ``quality.load_report``, and return the published raw table."""
    rid = landing.latest_run_id() if run_id is None else int(run_id)
    loaded = load_raw(warehouse, run_bars(landing, rid), allow_empty=allow_empty)
    warehouse.publish(ingest_report(landing, rid, loaded), *LOAD_REPORT)
    return loaded


def ingest_report(landing: Landing, run_id: int, bars: DataFrame | None = None) -> DataFrame:
    """Rows loaded per requested symbol, attempts, loaded/skipped, and a total.

    One row per distinct requested symbol text of the run and one total row
    (NULL symbol, status 'total'). Everything is grouped per symbol first;
    the total is summed from those small per-symbol rows.
    """
    bars = run_bars(landing, run_id) if bars is None else bars
    requested = symbol_universe(landing.symbol_batches, run_id).select("symbol").distinct()
    loaded = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    tries = landing.attempts_of_run(run_id).groupBy("symbol").agg(F.count(F.lit(1)).alias("attempts"))
    per_symbol = (
        requested.join(loaded, "symbol", "left")
        .join(tries, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        )
        .withColumn("status", F.when(F.col("n_rows") > 0, F.lit("loaded")).otherwise(F.lit("skipped")))
    )
    parts = loaded.select("n_rows", F.lit(0).cast("long").alias("attempts")).unionByName(
        tries.select(F.lit(0).cast("long").alias("n_rows"), "attempts")
    )
    total = parts.agg(
        F.lit(None).cast("string").alias("symbol"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.lit("total").alias("status"),
    )
    return per_symbol.unionByName(total)


def raw_backfill(warehouse: Warehouse, landing: Landing, run_ids: Iterable[int] | None = None) -> DataFrame:
    """Rebuild the raw bars of the given runs (default: all) in the table
    ``raw.stock_prices_by_run``, one folder per run.

    The new folders are written first; then each run's partition is pointed at
    its new folder, or dropped where the run has no rows now. Runs that are
    not given stay as they are.
    """
    spark = warehouse.spark
    ids = [r.run_id for r in landing.runs()] if run_ids is None else sorted({int(r) for r in run_ids})
    bars = all_run_bars(landing, ids).select("run_id", *RAW_COLUMNS)
    path = warehouse.write_files(bars, RAW_LAYER, BACKFILL_TABLE, partition_by=("run_id",))
    warehouse.ensure_layer(RAW_LAYER)
    table = warehouse.qualified(RAW_LAYER, BACKFILL_TABLE)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in bars.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (run_id) LOCATION '{path}'")
    # one row per load run
    landed = {r.run_id for r in spark.read.schema(bars.schema).parquet(path).select("run_id").distinct().collect()}
    for run in ids:
        part = f"PARTITION (run_id = {run})"
        if run in landed:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION '{path}/run_id={run}'")
            spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{path}/run_id={run}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {part}")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).select("run_id", *RAW_COLUMNS)


# Expected-result SQL (DuckDB, over the four landing tables as views): the raw bars
# of the latest run, as CTEs ``run`` and ``raw`` to build further queries on.
RAW_BARS_OF_LATEST_RUN_CTES = """
run AS (
    SELECT run_id, run_ts, CAST(run_ts AS DATE) AS run_date
    FROM load_runs WHERE run_id = (SELECT max(run_id) FROM load_runs)
),
raw AS (
    SELECT q.symbol,
           CAST(q.bar_ts AS DATE) AS date,
           CASE WHEN (lower(CAST(q.open AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.open END AS open,
           CASE WHEN (lower(CAST(q.high AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.high END AS high,
           CASE WHEN (lower(CAST(q.low AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.low END AS low,
           CASE WHEN (lower(CAST(q.close AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.close END AS close,
           CAST(q.volume AS DOUBLE) AS volume
    FROM quote_landing q
    WHERE q.run_id = (SELECT run_id FROM run)
      AND EXISTS (
          SELECT 1 FROM fetch_attempts f
          WHERE f.batch_id = q.batch_id AND f.symbol = q.symbol
            AND f.attempt = q.attempt AND f.outcome = 'ok')
)
"""

# Expected-result SQL: ingest_run's rows for the latest run.
INGEST_RUN_SQL = "WITH " + RAW_BARS_OF_LATEST_RUN_CTES + "SELECT * FROM raw"

# Expected-result SQL: the load report of the latest run.
INGEST_REPORT_SQL = "WITH " + RAW_BARS_OF_LATEST_RUN_CTES + """,
items AS (
    SELECT DISTINCT trim(x, ' ') AS symbol
    FROM symbol_batches b, unnest(string_split(b.symbol_list, ',')) AS t(x)
    WHERE b.run_id = (SELECT run_id FROM run) AND trim(x, ' ') <> ''
),
tries AS (
    SELECT f.symbol, count(*) AS attempts FROM fetch_attempts f
    WHERE f.batch_id IN (SELECT batch_id FROM symbol_batches WHERE run_id = (SELECT run_id FROM run))
    GROUP BY f.symbol
),
loaded AS (SELECT symbol, count(*) AS n_rows FROM raw GROUP BY symbol)
SELECT i.symbol, CAST(coalesce(l.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(t.attempts, 0) AS BIGINT) AS attempts,
       CASE WHEN coalesce(l.n_rows, 0) > 0 THEN 'loaded' ELSE 'skipped' END AS status
FROM items i LEFT JOIN loaded l ON l.symbol = i.symbol LEFT JOIN tries t ON t.symbol = i.symbol
UNION ALL
SELECT NULL, CAST((SELECT count(*) FROM raw) AS BIGINT),
       CAST((SELECT coalesce(sum(attempts), 0) FROM tries) AS BIGINT), 'total'
"""

# Expected-result SQL: every run's raw bars tagged with the run.
RAW_BACKFILL_SQL = """
SELECT q.run_id, q.symbol, CAST(q.bar_ts AS DATE) AS date,
       CASE WHEN (lower(CAST(q.open AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.open END AS open,
       CASE WHEN (lower(CAST(q.high AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.high END AS high,
       CASE WHEN (lower(CAST(q.low AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.low END AS low,
       CASE WHEN (lower(CAST(q.close AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE q.close END AS close,
       CAST(q.volume AS DOUBLE) AS volume
FROM quote_landing q
WHERE EXISTS (SELECT 1 FROM fetch_attempts f WHERE f.batch_id = q.batch_id AND f.symbol = q.symbol
              AND f.attempt = q.attempt AND f.outcome = 'ok')
"""
