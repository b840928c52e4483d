"""The landing tables written by the scheduled downloads.

``load_runs`` (one row per load run), ``symbol_batches`` (the configured
symbol lists, one row per request batch), ``fetch_attempts`` (one row per
request attempt and its outcome) and ``quote_landing`` (one row per bar of
every returned frame). Nothing in them is validated or de-duplicated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TABLES = ("load_runs", "symbol_batches", "fetch_attempts", "quote_landing")


@dataclass(frozen=True)
class RunInfo:
    """Scalar parameters of one load run (a single small row of ``load_runs``)."""

    run_id: int
    run_ts: str  # wall-clock text, e.g. '2026-03-09 18:00:03'
    run_date: str  # 'YYYY-MM-DD'
    period: str
    bar_interval: str

    @property
    def period_days(self) -> int:
        return parse_period_days(self.period)


def parse_period_days(period: str) -> int:
    """``'180d'`` -> 180. Only day periods are meaningful for daily bars."""
    m = re.fullmatch(r"\s*(\d+)\s*d\s*", period or "")
    if not m:
        raise ValueError(f"unsupported period {period!r}; expected a number of days such as '180d'")
    return int(m.group(1))


class Landing:
    """Lazy access to the four landing tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def load_runs(self) -> DataFrame:
        return self.table("load_runs")

    @property
    def symbol_batches(self) -> DataFrame:
        return self.table("symbol_batches")

    @property
    def fetch_attempts(self) -> DataFrame:
        return self.table("fetch_attempts")

    @property
    def quote_landing(self) -> DataFrame:
        return self.table("quote_landing")

    # -- run parameters -------------------------------------------------
    def run_ids(self) -> list[int]:
        """All run ids in time order (``load_runs`` is a small fixed table)."""
        return [r[0] for r in self.load_runs.select("run_id").orderBy("run_id").collect()]

    def latest_run_id(self) -> int:
        row = self.load_runs.agg(F.max("run_id")).first()
        if row is None or row[0] is None:
            raise ValueError("load_runs is empty")
        return int(row[0])

    def run(self, run_id: int | None = None) -> RunInfo:
        """One run's parameters (default: the latest run), in one small query."""
        runs = self.load_runs
        if run_id is None:
            picked = runs.orderBy(F.col("run_id").desc())
        else:
            picked = runs.filter(F.col("run_id") == F.lit(int(run_id)))
        rows = (
            picked.select(
                "run_id",
                F.col("run_ts").cast("string").alias("run_ts"),
                F.to_date("run_ts").cast("string").alias("run_date"),
                "period",
                "bar_interval",
            )
            .limit(1)
            .collect()
        )
        if not rows:
            raise ValueError("load_runs is empty" if run_id is None else f"run {run_id} is not in load_runs")
        r = rows[0]
        return RunInfo(int(r.run_id), r.run_ts, r.run_date, r.period, r.bar_interval)

    def runs(self) -> list[RunInfo]:
        rows = (
            self.load_runs.select(
                "run_id",
                F.col("run_ts").cast("string").alias("run_ts"),
                F.to_date("run_ts").cast("string").alias("run_date"),
                "period",
                "bar_interval",
            )
            .orderBy("run_id")
            .collect()
        )
        return [RunInfo(int(r.run_id), r.run_ts, r.run_date, r.period, r.bar_interval) for r in rows]

    # -- per-run slices ---------------------------------------------------
    def batches_of_run(self, run_id: int) -> DataFrame:
        return self.symbol_batches.filter(F.col("run_id") == F.lit(run_id))

    def attempts_of_run(self, run_id: int) -> DataFrame:
        """Attempts of the batches of one run (a semi join on the batch ids)."""
        batch_ids = self.batches_of_run(run_id).select("batch_id")
        return self.fetch_attempts.join(batch_ids, "batch_id", "left_semi")

    def landing_of_run(self, run_id: int) -> DataFrame:
        return self.quote_landing.filter(F.col("run_id") == F.lit(run_id))
