"""Landed quote frames -> typed bar records.

The quote service answers each requested symbol with a frame of bars. The
landing table keeps every returned frame; these functions pick the frames a
run actually kept and give them the raw table's types.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.bars import nan_to_null
from barlake.schemas import RAW_COLUMNS

PRICE_FIELDS = ("open", "high", "low", "close")


def normalized_columns() -> list:
    """Typed bar columns from a landed frame: the calendar date of ``bar_ts``
    (time of day dropped), prices as doubles with NaN -> NULL, volume as a
    double. Other provider columns (``adj_close``) are not carried."""
    return [
        F.to_date(F.col("bar_ts")).alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
        F.col("volume").cast("double").alias("volume"),
    ]


def normalize_bars(quote_landing: DataFrame) -> DataFrame:
    """Every landed row as a typed bar: ``run_id, batch_id, symbol, date,
    open, high, low, close, volume``. Nothing is filtered, re-cased or
    de-duplicated; zero and negative values are kept as they are."""
    return quote_landing.select("run_id", "batch_id", "symbol", *normalized_columns())


def ok_requests(attempts: DataFrame) -> DataFrame:
    """``(batch_id, symbol, attempt)`` of the attempts that returned a frame."""
    return attempts.filter(F.col("outcome") == F.lit("ok")).select("batch_id", "symbol", "attempt")


def delivered_frames(landing: DataFrame, attempts: DataFrame) -> DataFrame:
    """Landed rows whose request attempt ended ``ok``.

    Frames without an ok attempt are rare, so they are listed, one short row
    for each, and taken out where the landed rows lie. The rows themselves are
    never shuffled, however many attempts there are.
    """
    request = ["batch_id", "symbol", "attempt"]
    unanswered = landing.select(request).distinct().join(ok_requests(attempts), request, "left_anti")
    return landing.join(F.broadcast(unanswered), request, "left_anti").dropna(subset=request)


def raw_bars(delivered: DataFrame) -> DataFrame:
    """Delivered landing rows in the raw table's seven columns."""
    return delivered.select("symbol", *normalized_columns()).select(*RAW_COLUMNS)


def source_symbol_history(
    landing: DataFrame,
    attempts: DataFrame,
    as_of: str,
    period_days: int,
    symbols: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Offline quote source: the trailing ``period_days`` of daily bars per
    symbol up to ``as_of``, as the service delivered them in one run.

    ``landing`` and ``attempts`` are one run's rows. A symbol's answer is the
    frame(s) of the smallest batch that got an ok answer for it; the days kept
    are ``as_of - period_days < date <= as_of``. ``symbols`` restricts the
    request: a list (matched exactly) or a one-column DataFrame of symbols.
    Symbols without an answer give no rows.
    """
    ok = ok_requests(attempts)
    if symbols is not None:
        if isinstance(symbols, DataFrame):
            wanted = symbols.select(F.col(symbols.columns[0]).alias("symbol"))
            ok = ok.join(wanted, "symbol", "left_semi")
        else:
            ok = ok.filter(F.col("symbol").isin(list(symbols)))
    first_batch = ok.groupBy("symbol").agg(F.min("batch_id").alias("batch_id"))
    answer = ok.join(first_batch, ["symbol", "batch_id"], "left_semi")
    rows = landing.join(answer, ["batch_id", "symbol", "attempt"], "left_semi")
    day = F.to_date("bar_ts")
    end = F.lit(as_of).cast("date")
    kept = rows.filter((day <= end) & (day > F.date_sub(end, int(period_days))))
    return raw_bars(kept)


def wide_to_long(
    wide: DataFrame,
    id_columns: Iterable[str] = ("batch_id", "bar_ts"),
    symbol_of_column: Mapping[str, str] | None = None,
    header: str | None = None,
) -> DataFrame:
    """Reshape a wide provider frame - one nullable struct column of bar
    fields per symbol - into long rows ``(*id_columns, symbol, fields...)``.

    Struct column names are the symbols unless ``symbol_of_column`` maps them.
    Frames of different symbols can be stacked: ``header`` then names a column
    with the list of each row's symbols, in the order of the struct columns.
    Where a struct is NULL the symbol has no bar at that time and no row is
    produced. Field values pass through unchanged (NaN stays NaN).
    """
    ids = list(id_columns)
    value_cols = [c for c in wide.columns if c not in (*ids, header)]
    mapping = dict(symbol_of_column or {})
    names = [F.lit(mapping.get(c, c)) if header is None else F.get(header, F.lit(i)) for i, c in enumerate(value_cols)]
    # One array entry per symbol column, NULL bars filtered out inside the
    # row, so only the bars that exist are generated.
    entries = F.array(
        *[F.struct(name.alias("symbol"), F.col(f"`{c}`").alias("bar")) for name, c in zip(names, value_cols)]
    )
    present = F.filter(entries, lambda e: e["bar"].isNotNull())
    long = wide.select(*ids, F.inline(present))
    return long.select(*ids, "symbol", "bar.*")
