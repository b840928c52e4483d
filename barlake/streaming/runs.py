"""Turning a stream of landed rows into complete load runs.

Landed rows arrive in run order: every row of a run lands before any row of
a later run. A run is therefore complete once rows of a later run appear, or
once the input is drained (``finish``). Each micro-batch is buffered in the
job's state folder by run and batch id (a replayed batch overwrites its own
partitions), and the runs each batch touched are logged in a tiny file per
batch, so finding complete runs never re-reads the buffered rows; complete runs are handed to ``process_run`` in run order
and then marked done. Stream progress lives in the query's checkpoint and the
done markers in the state folder, so a restart neither repeats nor skips a
run; ``process_run`` must itself be idempotent (publishing a table or
re-merging a run is).
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RunCompletion:
    """A ``foreachBatch`` handler that processes complete runs in order.

    Rows that land for a run already processed redo that run and all later
    ones. Where results build on earlier runs, ``restart`` clears them first,
    and every run is processed again from the buffered rows.
    """

    def __init__(self, spark: SparkSession, state_folder: str, process_run: Callable[[int, DataFrame], None],
                 restart: Callable[[], None] | None = None):
        self.spark = spark
        self.state = state_folder.rstrip("/")
        self.process_run = process_run
        self.restart = restart

    @property
    def buffer_path(self) -> str:
        return f"{self.state}/buffer"

    @property
    def seen_path(self) -> str:
        return f"{self.state}/seen"

    @property
    def done_path(self) -> str:
        return f"{self.state}/done"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def _seen_runs(self) -> list[int]:
        seen = self._read(self.seen_path)
        if seen is None:
            return []
        return sorted({int(r[0]) for r in seen.select("run_id").distinct().collect()})

    def _done_runs(self) -> dict[int, int]:
        """Processed runs, each with the number of rows it had then."""
        done = self._read(self.done_path)
        return {} if done is None else {int(r.run_id): int(r.rows) for r in done.select("run_id", "rows").collect()}

    def _mark(self, run_id: int, rows: int) -> None:
        self.spark.createDataFrame([(run_id, rows)], "run_id bigint, rows bigint").write.mode("overwrite").parquet(
            f"{self.done_path}/marker={run_id}"
        )

    def run_rows(self, run_id: int) -> DataFrame:
        """The buffered landed rows of one run (one partition folder)."""
        return self.spark.read.parquet(f"{self.buffer_path}/run_id={run_id}").drop("batch").withColumn(
            "run_id", F.lit(run_id).cast("bigint")
        )

    def _complete(self, runs: list[int]) -> None:
        done = self._done_runs()
        rows = {r: self.run_rows(r).count() for r in runs}
        changed = [r for r in runs if r in done and done[r] != rows[r]]
        if changed:
            again = [r for r in done if self.restart or r >= changed[0]]
            for r in again:  # first, so that a stopped redo is taken up again
                self._mark(r, -1)
            if self.restart:
                self.restart()
            runs, done = sorted({*runs, *again}), {r: n for r, n in done.items() if r not in again}
        for r in runs:
            if r not in done:
                self.process_run(r, self.run_rows(r))
                self._mark(r, rows.get(r) or self.run_rows(r).count())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Not cached: the runs of a batch are found from one column, and landed rows may be more than memory holds.
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "batch")
            .parquet(self.buffer_path)
        )
        batch.select("run_id").distinct().write.mode("overwrite").parquet(f"{self.seen_path}/batch={batch_id}")
        seen = self._seen_runs()
        if seen:
            self._complete([r for r in seen if r < seen[-1]])

    def finish(self) -> None:
        """The input is drained: every run seen so far is complete."""
        self._complete(self._seen_runs())


def run_stream(
    spark: SparkSession,
    landing_path: str,
    schema,
    handler: RunCompletion,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Read ``landing_path`` as a file stream until drained, feeding ``handler``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_path)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    handler.finish()
