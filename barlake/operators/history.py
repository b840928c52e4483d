"""Type-2 (slowly changing dimension) history as pure DataFrame functions.

Transitions for one key at merge time ``t``:

* no open version, key in source    -> open a version (``valid_from = updated_at = t``)
* open version, key in source, tracked columns equal (NULL equals NULL)
                                    -> keep the stored row unchanged
* open version, tracked columns differ
                                    -> close it (``valid_to = t``), open the source row
* open version, key not in source   -> close it; no tombstone

Closed versions never change. Intervals are half-open ``[valid_from, valid_to)``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.bars import run_timestamp

OPEN = "open"
CLOSED = "closed"
STATE = "state"


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes last in ``order`` (fully equal rows
    count once). A partial aggregation, so repeated rows collapse before the
    shuffle."""
    rest = [*order, *[c for c in df.columns if c not in (*key, *order)]]
    picked = df.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def version_id(key: Sequence[str], valid_from: Column) -> Column:
    """A unique id per version: a hash of the key and the version's start."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("␀")) for k in key]
    return F.md5(F.concat_ws("|", *parts, valid_from.cast("string")))


def match_columns(key: Sequence[str]) -> list[str]:
    """Names of the non-null columns that stand for a key in joins."""
    return [n for i in range(len(key)) for n in (f"_key{i}", f"_null{i}")]


def with_match_columns(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add non-null stand-ins for the key columns (text value and NULL flag),
    so plain equality on them is NULL-safe equality on the key and a table can
    be bucketed on them."""
    cols = {}
    for i, k in enumerate(key):
        cols[f"_key{i}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
        cols[f"_null{i}"] = F.col(k).isNull()
    return df.withColumns(cols)


def merge_versions(
    open_versions: DataFrame,
    source: DataFrame,
    merge_ts: str,
    key: Sequence[str],
    tracked: Sequence[str],
    match_on: Sequence[str] | None = None,
) -> DataFrame:
    """Merge one source (one row per key) into the open versions at ``merge_ts``.

    Returns the affected and unaffected open versions plus the versions this
    merge closes, each tagged in column ``state`` ('open' or 'closed'). Rows
    that were already closed are not read. One full outer join on the key,
    then a generator emits one or two rows per key, so the join runs once.
    ``match_on`` names key stand-in columns present in both inputs (see
    ``with_match_columns``); the join then uses plain equality on them, which
    lets a side stored bucketed on them skip its shuffle.
    """
    t = run_timestamp(merge_ts)
    value_cols = [c for c in source.columns]
    o = open_versions.select(*[F.col(c).alias(f"o_{c}") for c in open_versions.columns], F.lit(True).alias("_in_o"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in value_cols], F.lit(True).alias("_in_s"))
    cond = None
    for k in key if match_on is None else match_on:
        c = F.col(f"o_{k}").eqNullSafe(F.col(f"s_{k}")) if match_on is None else F.col(f"o_{k}") == F.col(f"s_{k}")
        cond = c if cond is None else cond & c
    j = o.join(s, cond, "full_outer")
    in_o = F.coalesce(F.col("_in_o"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    same = None
    for c in tracked:
        e = F.col(f"o_{c}").eqNullSafe(F.col(f"s_{c}"))
        same = e if same is None else same & e
    changed = in_o & in_s & ~same
    close_old = in_o & (~in_s | changed)
    open_new = in_s & (~in_o | changed)

    hist_cols = open_versions.columns
    old = F.struct(
        *[
            (F.when(close_old, t).otherwise(F.col("o_valid_to")) if c == "valid_to" else F.col(f"o_{c}")).alias(c)
            for c in hist_cols
        ],
        F.when(close_old, F.lit(CLOSED)).otherwise(F.lit(OPEN)).alias(STATE),
    )
    new_fields = []
    for c in hist_cols:
        if c == "scd_id":
            new_fields.append(version_id([f"s_{k}" for k in key], t).alias(c))
        elif c in ("updated_at", "valid_from"):
            new_fields.append(t.alias(c))
        elif c == "valid_to":
            new_fields.append(F.lit(None).cast("timestamp_ntz").alias(c))
        else:
            new_fields.append(F.col(f"s_{c}").alias(c))
    new = F.struct(*new_fields, F.lit(OPEN).alias(STATE))
    rows = F.filter(
        F.array(F.when(in_o, old), F.when(open_new, new)),
        lambda x: x.isNotNull(),
    )
    return j.select(F.explode(rows).alias("v")).select("v.*")


def history_changes(
    history: DataFrame, key: Sequence[str] = ("symbol", "date"), values: Sequence[str] = ("close",)
) -> DataFrame:
    """Per merge time and key, what the merge did: 'insert' (a version opened
    with none closed), 'update' (one closed and one opened) or 'delete' (one
    closed, none opened), with ``old_<v>`` and ``new_<v>`` for each column in
    ``values`` taken from the closed and the new version.

    Derived from the history alone: every version contributes an 'opened'
    event at ``valid_from`` and, once closed, a 'closed' event at ``valid_to``.
    """
    types = dict(history.dtypes)
    nulls = {v: F.lit(None).cast(types[v]) for v in values}
    opened = F.struct(
        F.col("valid_from").alias("t"), F.lit(True).alias("opened"),
        *[nulls[v].alias(f"old_{v}") for v in values], *[F.col(v).alias(f"new_{v}") for v in values],
    )
    closed = F.struct(
        F.col("valid_to").alias("t"), F.lit(False).alias("opened"),
        *[F.col(v).alias(f"old_{v}") for v in values], *[nulls[v].alias(f"new_{v}") for v in values],
    )
    ev = history.select(
        *key, F.explode(F.array(opened, F.when(F.col("valid_to").isNotNull(), closed))).alias("e")
    ).filter(F.col("e").isNotNull())
    pick_old = F.max_by(F.struct(*[F.col(f"e.old_{v}").alias(v) for v in values]), ~F.col("e.opened"))
    pick_new = F.max_by(F.struct(*[F.col(f"e.new_{v}").alias(v) for v in values]), F.col("e.opened"))
    g = ev.groupBy(*key, F.col("e.t").alias("t")).agg(
        F.max(~F.col("e.opened")).alias("_closed"),
        F.max(F.col("e.opened")).alias("_opened"),
        pick_old.alias("_old"),
        pick_new.alias("_new"),
    )
    change = (
        F.when(F.col("_closed") & F.col("_opened"), F.lit("update"))
        .when(F.col("_opened"), F.lit("insert"))
        .otherwise(F.lit("delete"))
    )
    old_vals = [F.when(F.col("_closed"), F.col(f"_old.{v}")).alias(f"old_{v}") for v in values]
    new_vals = [F.when(F.col("_opened"), F.col(f"_new.{v}")).alias(f"new_{v}") for v in values]
    return g.select(*key, "t", change.alias("change"), *old_vals, *new_vals)


def rebuild_versions(
    sources: DataFrame,
    runs: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """The history that merging the sources of many runs in order would give,
    computed in one pass.

    ``sources`` holds one row per key and run (column ``run_id``); ``runs``
    holds ``run_id, run_ts, ordinal`` for every merged run, ``ordinal``
    counting 1, 2, ... in run order. Per key, a version starts at a run where
    the key is present and either was absent from the previous run or its
    tracked columns differ from the previous run's (NULL equals NULL); it
    ends (``valid_to``) at the first later run where the key is absent or
    changed. Each key's window holds at most one row per run.
    """
    r = F.broadcast(runs.select("run_id", F.col("run_ts").alias("_ts"), F.col("ordinal").alias("_ord")))
    s = sources.join(r, "run_id")
    w = Window.partitionBy(*key).orderBy("_ord")
    prev_ord = F.lag("_ord").over(w)
    same = None
    for c in tracked:
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    start = prev_ord.isNull() | (prev_ord != F.col("_ord") - F.lit(1)) | ~same
    s = s.withColumn("_start", start.cast("int"))
    s = s.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    values = [c for c in sources.columns if c not in (*key, "run_id")]
    per = s.groupBy(*key, "_version").agg(
        F.min_by(F.struct(*values, F.col("_ts")), F.col("_ord")).alias("_first"),
        F.max("_ord").alias("_last"),
    )
    ends = F.broadcast(runs.select((F.col("ordinal") - F.lit(1)).alias("_last"), F.col("run_ts").alias("valid_to")))
    out = per.join(ends, "_last", "left")
    valid_from = F.col("_first._ts")
    return out.select(
        *key,
        *[F.col(f"_first.{c}").alias(c) for c in values],
        version_id(key, valid_from).alias("scd_id"),
        valid_from.alias("updated_at"),
        valid_from.alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"),
    )
