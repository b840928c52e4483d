"""The daily transform job.

In order: the row-count gate (an empty raw table stops the run before any
model); the staged bars published as a view over the raw table; the moving
averages, RSI and combined indicator tables written whole; the price and
RSI-signal histories merged at the run timestamp; finally the declared
checks, written as a report. A failed check ends the job with an error after
everything is written - checks never undo writes. Any model can be rebuilt
alone from the current upstream tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.history import last_per_key, match_columns, with_match_columns
from barlake.operators.indicators import indicator_compact
from barlake.operators.ordered import COPY, expand_copies
from barlake.operators.quality import (
    ChecksFailed,
    failed_checks,
    not_null_report,
    primary_key_report,
    require_rows,
)
from barlake.operators.relational import union_all
from barlake.operators.signals import signal_source
from barlake.operators.staging import DERIVED, STAGING_VIEW_SQL, derived_columns
from barlake.functions.bars import rsi_label, run_timestamp, trend_label, volume_label
from barlake.plans.history import VersionedTable
from barlake.plans.ingest import RAW_LAYER, RAW_TABLE
from barlake.plans.tables import Warehouse
from barlake.schemas import (
    HISTORY_KEY,
    INDICATOR_COLUMNS,
    MOVING_AVERAGE_COLUMNS,
    PRICE_HISTORY_COLUMNS,
    PRICE_HISTORY_TRACKED,
    RSI_COLUMNS,
    SIGNAL_HISTORY_COLUMNS,
    SIGNAL_HISTORY_TRACKED,
    STAGED_COLUMNS,
)

STAGING = ("staging", "stg_stock_prices")
MOVING_AVERAGES = ("analytics", "stock_moving_averages")
RSI = ("analytics", "stock_rsi")
INDICATORS = ("analytics", "stock_technical_indicators")
PRICE_ARCHIVE = ("snapshots", "stock_prices_snapshot_archive")
PRICE_SNAPSHOT = ("snapshots", "stock_prices_snapshot")
SIGNAL_SNAPSHOT = ("snapshots", "rsi_signals_snapshot")
CHECKS = ("quality", "check_report")

MODELS = ("staging", "moving_averages", "rsi", "technical_indicators", "price_history", "rsi_signal_history", "checks")

# Declared not-null columns per table.
NOT_NULL = {
    f"{RAW_LAYER}.{RAW_TABLE}": ("symbol", "date"),
    f"{STAGING[0]}.{STAGING[1]}": ("symbol", "date", "close"),
}
PRIMARY_KEY_TABLE = f"{RAW_LAYER}.{RAW_TABLE}"


HISTORY_BUCKETS_CONF = "barlake.history.buckets"


def history_buckets(wh: Warehouse) -> int | None:
    """Bucket count for history tables merged daily: the session setting
    ``barlake.history.buckets``, or None for plain files.

    Buckets save each merge the shuffle of the whole history, but every task
    writes a file per bucket, which costs more than it saves until a history
    has gigabytes. Set the number of shuffle partitions there, and keep it; a
    change costs one merge a shuffle of the history."""
    configured = wh.spark.conf.get(HISTORY_BUCKETS_CONF, None)
    return int(configured) if configured else None


def price_history_table(wh: Warehouse, buckets: int | None = None, target: tuple[str, str] = PRICE_SNAPSHOT) -> VersionedTable:
    schema = wh.spark.createDataFrame(
        [], "symbol string, date date, open double, high double, low double, close double, volume double, "
        "daily_range double, daily_return_pct double, loaded_at timestamp_ntz, scd_id string, "
        "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz",
    ).schema
    assert [f.name for f in schema.fields] == PRICE_HISTORY_COLUMNS
    return VersionedTable(wh, *target, schema, HISTORY_KEY, PRICE_HISTORY_TRACKED, buckets=buckets, derived=derived_columns())


def signal_history_table(wh: Warehouse, buckets: int | None = None) -> VersionedTable:
    schema = wh.spark.createDataFrame(
        [], "symbol string, date date, close double, price_change double, rsi_14 double, rsi_signal string, "
        "scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz",
    ).schema
    assert [f.name for f in schema.fields] == SIGNAL_HISTORY_COLUMNS
    return VersionedTable(wh, *SIGNAL_SNAPSHOT, schema, HISTORY_KEY, SIGNAL_HISTORY_TRACKED, buckets=buckets)


def price_history_source(staged: DataFrame, by: tuple[str, ...] = (), matched: bool = False) -> DataFrame:
    """One staged row per ``(symbol, date)``: fully equal rows once, else the
    last in bar order. ``by`` keeps independent series (such as runs) apart.
    With ``matched`` the rows are grouped on the key's stand-in columns
    (``with_match_columns``), so they come out partitioned the way a
    bucketed history is stored and the merge needs no further shuffle.

    Range and return follow from the prices, so they are derived again
    afterwards instead of being shuffled. The rows of many series are dealt
    out by the history's key at once, as the history needs them."""
    order = ("close", "open", "high", "low", "volume")
    bars = staged.select(*by, *[c for c in STAGED_COLUMNS if c not in DERIVED])
    keys = list(HISTORY_KEY)
    if matched:
        keys = match_columns(HISTORY_KEY)
        bars = with_match_columns(bars, HISTORY_KEY)
    if by:
        bars = bars.repartition(*keys)
    picked = last_per_key(bars, [*by, *keys], order).withColumns(derived_columns())
    return picked.select(*by, *STAGED_COLUMNS, *(keys if matched else []))


def check_suite(raw: DataFrame, staged: DataFrame, table_name: str | None = None) -> DataFrame:
    """Every declared check as one report row: not-null on raw symbol and
    date and on staged symbol, date and close; primary key on raw
    ``symbol,date``."""
    raw_name, staged_name = list(NOT_NULL)
    parts = [
        not_null_report(raw, raw_name, NOT_NULL[raw_name]),
        not_null_report(staged, staged_name, NOT_NULL[staged_name]),
        primary_key_report(raw, PRIMARY_KEY_TABLE),
    ]
    report = union_all(*parts)
    if table_name is not None:
        report = report.filter(F.col("table_name") == F.lit(table_name))
    return report


def run_checks(wh: Warehouse, raw: DataFrame, staged: DataFrame, table_name: str | None = None,
               fail: bool = True) -> DataFrame:
    """Write the check report and raise ``ChecksFailed`` on any failure."""
    report = wh.publish(check_suite(raw, staged, table_name), *CHECKS)
    if fail:
        n = failed_checks(report)
        if n:
            raise ChecksFailed(f"{n} declared check(s) failed; see {CHECKS[0]}.{CHECKS[1]}", report)
    return report


@dataclass
class RefreshResult:
    report: DataFrame
    published: list[tuple[str, str, str]]


def _indicator_rows(staged: DataFrame, run_ts: str) -> DataFrame:
    """The rows of the combined indicator table, and what the other tables need besides."""
    return expand_copies(indicator_compact(staged)).select(
        *[c for c in INDICATOR_COLUMNS if c not in ("rsi_signal", "trend_signal", "volume_signal", "created_at")],
        rsi_label("rsi_14").alias("rsi_signal"),
        trend_label("sma_7", "sma_20").alias("trend_signal"),
        volume_label("volume", "avg_volume_20").alias("volume_signal"),
        run_timestamp(run_ts).alias("created_at"),
        "price_change", COPY,
    )


def _indicator_outputs(rows: DataFrame) -> dict[str, DataFrame]:
    rows = rows.withColumnRenamed("created_at", "transformed_at")
    return {
        "moving_averages": rows.select(*MOVING_AVERAGE_COLUMNS),
        "rsi": rows.filter(F.col("rsi_14").isNotNull()).select(*RSI_COLUMNS),
    }


def refresh(
    wh: Warehouse,
    run_ts: str,
    models: Iterable[str] | None = None,
    fail_on_checks: bool = True,
) -> RefreshResult:
    """Run the transform job on the published raw table at ``run_ts``.

    ``models`` limits the run to some of ``MODELS`` (each is rebuilt from the
    current upstream tables with the same result as a full run).
    """
    todo = set(MODELS if models is None else models)
    unknown = todo - set(MODELS)
    if unknown:
        raise ValueError(f"unknown models {sorted(unknown)}; choose from {MODELS}")
    spark = wh.spark
    published: list[tuple[str, str, str]] = []
    raw = wh.read(RAW_LAYER, RAW_TABLE)
    require_rows(raw)

    if "staging" in todo or not wh.exists(*STAGING):
        sql = STAGING_VIEW_SQL.format(raw=wh.qualified(RAW_LAYER, RAW_TABLE), run_ts=run_ts)
        wh.publish_view(sql, *STAGING)
        published.append((*STAGING, "view"))
    staged = wh.read(*STAGING)

    wanted = todo & {"moving_averages", "rsi", "technical_indicators", "rsi_signal_history"}
    if wanted:
        # One window pass: the files of the combined table are written once, and
        # the other indicator tables and the signal source are read from them.
        combined = "technical_indicators" in todo
        rows = _indicator_rows(staged, run_ts)
        path = wh.write_files(rows, *(INDICATORS if combined else ("work", "indicator_rows")))
        rows = spark.read.schema(rows.schema).parquet(path)
        if combined:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*INDICATOR_COLUMNS).schema)
            wh.point_table(*INDICATORS, path, columns)
            published.append((*INDICATORS, "table"))
        outputs = _indicator_outputs(rows)
        for model, target in (("moving_averages", MOVING_AVERAGES), ("rsi", RSI)):
            if model in todo:
                wh.publish(outputs[model], *target)
                published.append((*target, "table"))

    if "price_history" in todo:
        buckets = history_buckets(wh)
        price_history_table(wh, buckets).merge(price_history_source(staged, matched=True), run_ts)
        published.append((*PRICE_SNAPSHOT, "table"))
    if "rsi_signal_history" in todo:
        buckets = history_buckets(wh)
        signal_history_table(wh, buckets).merge(signal_source(rows, matched=True), run_ts)
        published.append((*SIGNAL_SNAPSHOT, "table"))

    report = None
    if "checks" in todo:
        report = run_checks(wh, raw, staged, fail=fail_on_checks)
    return RefreshResult(report=report, published=published)
