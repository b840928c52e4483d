"""Symbol lists as configured: ``" AAA, BBB,,"`` -> items ``AAA``, ``BBB``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leading and trailing white space around an item.
_EDGE_SPACE = r"^\s+|\s+$"


def split_symbol_list(symbol_list) -> "F.Column":
    """Array of the kept items of a comma list: each piece trimmed of white
    space, empty pieces dropped, order kept. No case folding, no
    de-duplication."""
    pieces = F.split(symbol_list, ",", -1)
    trimmed = F.transform(pieces, lambda x: F.regexp_replace(x, _EDGE_SPACE, ""))
    return F.filter(trimmed, lambda x: x != F.lit(""))


def symbol_universe(symbol_batches: DataFrame, run_id: int | None = None) -> DataFrame:
    """One row per requested item of each batch: ``batch_id, position, symbol``.

    ``position`` is the 1-based index among the batch's kept items. The split
    runs row-locally (array functions), so no shuffle is needed.
    """
    batches = symbol_batches
    if run_id is not None:
        batches = batches.filter(F.col("run_id") == F.lit(run_id))
    return batches.select(
        "batch_id",
        F.posexplode(split_symbol_list(F.col("symbol_list"))).alias("pos", "symbol"),
    ).select(
        "batch_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "symbol",
    )
