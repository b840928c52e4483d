"""Per-symbol window computations that stay balanced when rows repeat.

The published bar order is: within a symbol by date, then close, open, high,
low, volume ascending; fully equal rows are interchangeable. A symbol may
arrive many times over - the benchmark lands once per request batch - so one
symbol can hold a large share of all rows. A plain
``Window.partitionBy("symbol")`` would put all of them in one task.

Instead, fully equal rows are first collapsed into one row with a copy count
(a ``groupBy`` whose partial aggregation runs before the shuffle, so copies
collapse map-side). The window then runs over at most ``2 * reach`` copies of
each distinct row, where ``reach`` is the longest frame (back or ahead) any
window uses. Copies beyond that cap lie in the middle of a run of identical
rows: every frame around them sees only identical rows, so their values
equal those of copy number ``reach``. That copy carries the number of rows
it stands for in ``_reps``, and ``expand_copies`` restores one output row per
input row. The result is exactly what the plain window gives, with the work
per symbol bounded by its number of *distinct* bars.

When the caller can state those middle copies' values directly (``steady``:
every mean over identical rows is the row's own value, a change is 0), the
middle copies skip the window altogether: they come from the collapsed rows,
which are spread over tasks by their full bar value, and are expanded in
chunks that are redistributed over tasks. No task then produces more than a
bounded number of any symbol's rows.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BAR_ORDER: tuple[str, ...] = ("date", "close", "open", "high", "low", "volume")

REPS = "_reps"
COPY = "_copy"
_COPIES = "_copies"
_COPY = COPY


def bar_window(partition: Sequence[str] = ("symbol",), order: Sequence[str] = BAR_ORDER) -> WindowSpec:
    """Window in bar order over collapsed-and-capped rows (see module doc)."""
    return Window.partitionBy(*partition).orderBy(*[F.col(c).asc() for c in order], F.col(_COPY).asc())


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The row and up to ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def _collapsed_series(bars: DataFrame, series: Sequence[str], partition: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Distinct bars of each series with their number of copies, dealt out by symbol.

    A bar that many series have travels to its symbol once, with the list of
    these series. All later steps by symbol find the rows in place.
    """
    own, symbol = [c for c in bars.columns if c not in series], [c for c in partition if c not in series]
    counted = bars.repartition(*symbol, order[0]).groupBy(*bars.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    met = counted.groupBy(*own).agg(F.collect_list(F.struct(*series, _COPIES)).alias("_series"))
    return met.repartition(*symbol).select(*own, F.inline("_series")).select(*bars.columns, _COPIES)


def windowed_compact(
    bars: DataFrame,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    reach: int,
    partition: Sequence[str] = ("symbol",),
    order: Sequence[str] = BAR_ORDER,
    keep_position: bool = False,
    steady: Callable[[DataFrame], DataFrame] | None = None,
    series: Sequence[str] = (),
) -> DataFrame:
    """Apply ``add_columns(df, w)`` in bar order; return one row per distinct
    result with the number of input rows it stands for in ``_reps``.

    With ``keep_position`` the copy number ``_copy`` is kept: ordering by the
    bar order and then ``_copy`` puts compact rows in true row order.

    ``bars`` must consist of columns that identify a row (equal rows are
    interchangeable). ``reach`` is the longest window frame used, counting the
    current row, backwards or forwards. ``series`` names those columns of
    ``partition`` that tell series of mostly the same bars apart (load runs).
    """
    if reach < 1:
        raise ValueError("reach must be >= 1")
    cols = bars.columns
    collapsed = _collapsed_series(bars, series, partition, order) if series else bars.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    cap = 2 * reach
    capped = collapsed.withColumn(
        _COPY, F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col(_COPIES), F.lit(cap).cast("long"))))
    )
    out = add_columns(capped, bar_window(partition, order))
    if steady is None:
        reps = (
            F.when((F.col(_COPY) == F.lit(reach)) & (F.col(_COPIES) > F.lit(cap)), F.col(_COPIES) - F.lit(cap - 1))
            .otherwise(F.lit(1).cast("long"))
        )
        out = out.withColumn(REPS, reps).drop(_COPIES)
    else:
        # Middle copies: stated directly from the collapsed rows; they sort
        # with copy number ``reach``, whose values they share.
        middle = steady(
            collapsed.filter(F.col(_COPIES) > F.lit(cap)).withColumn(_COPY, F.lit(reach).cast("long"))
        ).withColumn(REPS, F.col(_COPIES) - F.lit(cap))
        out = out.withColumn(REPS, F.lit(1).cast("long")).drop(_COPIES)
        out = out.unionByName(middle.select(*out.columns))
    return out if keep_position else out.drop(_COPY)


# Largest array built while expanding copies; a row standing for more copies
# is expanded in chunks so that no task materialises an unbounded array.
EXPAND_CHUNK = 4096
CHUNK = "_chunk"


def _expand_in_place(compact: DataFrame) -> DataFrame:
    reps = F.col(REPS)
    chunk = F.lit(EXPAND_CHUNK).cast("long")
    n_chunks = F.floor((reps + chunk - F.lit(1)) / chunk).cast("long")
    chunked = compact.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - F.lit(1))))
    size = F.least(chunk, reps - F.col("_chunk") * chunk).cast("int")
    return chunked.withColumn(REPS, F.explode(F.array_repeat(F.lit(True), size))).drop(REPS, "_chunk")


def _expand_spread(heavy: DataFrame, keep_chunk: bool = False) -> DataFrame:
    """Rows standing for many copies: one descriptor row per chunk of copies,
    redistributed over tasks (only descriptors move), then expanded."""
    reps = F.col(REPS)
    chunk = F.lit(EXPAND_CHUNK).cast("long")
    n_chunks = F.floor((reps + chunk - F.lit(1)) / chunk).cast("long")
    chunked = heavy.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - F.lit(1))))
    chunked = chunked.withColumn(REPS, F.least(chunk, reps - F.col("_chunk") * chunk))
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in heavy.columns if c != REPS], F.col("_chunk")))
    rows = spread.withColumn(REPS, F.explode(F.array_repeat(F.lit(True), F.col(REPS).cast("int")))).drop(REPS)
    return rows if keep_chunk else rows.drop(CHUNK)


def expand_copies(compact: DataFrame, keep_chunk: bool = False) -> DataFrame:
    """One row per input row again: each compact row repeated ``_reps`` times.

    Rows standing for at most ``EXPAND_CHUNK`` copies expand where they are;
    larger ones are cut into chunks that are spread over tasks first. Best
    applied to stored compact rows, since the two parts each read the input.
    ``keep_chunk`` keeps the number of each copy's chunk in ``_chunk``.
    """
    light = compact.filter(F.col(REPS) <= F.lit(EXPAND_CHUNK))
    heavy = compact.filter(F.col(REPS) > F.lit(EXPAND_CHUNK))
    light = _expand_in_place(light)
    return (light.withColumn(CHUNK, F.lit(0).cast("long")) if keep_chunk else light).unionByName(_expand_spread(heavy, keep_chunk))


def windowed(
    bars: DataFrame,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    reach: int,
    partition: Sequence[str] = ("symbol",),
    order: Sequence[str] = BAR_ORDER,
    steady: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``windowed_compact`` with one row per input row.

    With ``steady``, the window's rows each stand for one input row and only
    the middle copies need expanding, which happens spread over tasks.
    Without it, the compact rows expand where they are.
    """
    compact = windowed_compact(bars, add_columns, reach, partition, order, steady=steady)
    if steady is None:
        return _expand_in_place(compact)
    one = compact.filter(F.col(REPS) == F.lit(1)).drop(REPS)
    many = compact.filter(F.col(REPS) > F.lit(1))
    return one.unionByName(_expand_spread(many))


def position(order: Sequence[str] = BAR_ORDER):
    """Sort key of a compact row in true row order within its symbol."""
    return F.struct(*[F.col(c) for c in order], F.col(_COPY))
