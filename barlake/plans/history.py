"""Published type-2 history tables.

A history table is stored as merge folders ``merges/merge=<id>/state=open``
and ``.../state=closed``. Every merge writes the full set of open versions
and only the versions it closes; closed versions are append-only and never
rewritten by a merge. The published object is a view that reads the open
versions of the latest merge and the closed versions of every committed
merge (partition pruning skips the rest). Swapping that view is the commit:
a merge that stops before it leaves the previous history whole, and running
it again gives the same result as one clean merge.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.bars import run_timestamp
from barlake.operators.history import CLOSED, OPEN, STATE, match_columns, merge_versions, version_id, with_match_columns
from barlake.plans.tables import CODEC, STORED_ROOT, WORK_LAYER, Warehouse, _q, layer_name


class MergeOrderError(ValueError):
    """A merge time earlier than the history's latest merge."""


@dataclass
class HistoryState:
    root: str
    merges: list[int] = field(default_factory=list)
    open_merge: int | None = None
    last_merge_ts: str | None = None


class VersionedTable:
    """A type-2 history table ``layer.name`` keyed by ``key``, versioning rows
    when any ``tracked`` column changes.

    With ``buckets``, each merge's versions are also registered as a table
    bucketed (and sorted) on the key, so the next merge reads its open
    versions already partitioned by key and shuffles only the source.
    ``derived`` gives the columns that follow from others of the same row;
    a merge computes them again instead of moving them, like version ids.
    """

    def __init__(self, warehouse: Warehouse, layer: str, name: str, schema: StructType, key, tracked,
                 buckets: int | None = None, derived: dict[str, Column] | None = None):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.layer = layer_name(layer)
        self.name = name
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.key = list(key)
        self.tracked = list(tracked)
        self.buckets = buckets
        self.derived = {**(derived or {}), "scd_id": version_id(self.key, F.col("valid_from"))}

    # -- state -----------------------------------------------------------
    def exists(self) -> bool:
        return self.wh.exists(self.layer, self.name)

    def state(self) -> HistoryState | None:
        if not self.exists():
            return None
        props = self.wh.properties(self.layer, self.name)
        if STORED_ROOT not in props:
            return None
        merges = [int(x) for x in props.get("barlake.merges", "").split(",") if x]
        open_merge = props.get("barlake.open") or None
        return HistoryState(
            root=props[STORED_ROOT],
            merges=merges,
            open_merge=int(open_merge) if open_merge else None,
            last_merge_ts=props.get("barlake.last_merge_ts") or None,
        )

    def _empty_select(self) -> str:
        cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {_q(f.name)}" for f in self.schema.fields)
        return f"SELECT {cols} WHERE 1 = 0"

    def _view_sql(self, st: HistoryState) -> str:
        cols = ", ".join(_q(c) for c in self.columns)
        closed = [m for m in st.merges]
        if not closed and st.open_merge is None:
            return self._empty_select()
        preds = []
        if closed:
            preds.append(f"(state = '{CLOSED}' AND merge IN ({', '.join(str(m) for m in closed)}))")
        if st.open_merge is not None:
            preds.append(f"(state = '{OPEN}' AND merge = {st.open_merge})")
        return f"SELECT {cols} FROM parquet.`{st.root}/merges` WHERE {' OR '.join(preds)}"

    def _commit(self, st: HistoryState) -> None:
        self.wh.ensure_layer(self.layer)
        fq = self.wh.qualified(self.layer, self.name)
        values = {
            STORED_ROOT: st.root,
            "barlake.merges": ",".join(str(m) for m in st.merges),
            "barlake.open": "" if st.open_merge is None else str(st.open_merge),
            "barlake.last_merge_ts": st.last_merge_ts or "",
        }
        props = ", ".join(f"'{k}' = '{v}'" for k, v in values.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {fq} TBLPROPERTIES ({props}) AS {self._view_sql(st)}")

    def _new_state(self) -> HistoryState:
        root = f"{self.wh.root}/{self.layer}/{self.name}/h-{uuid.uuid4().hex[:12]}"
        # A zero-row file that carries the schema, so the merge folder always
        # has a readable schema even before any version exists.
        self.spark.createDataFrame([], self.schema).write.parquet(f"{root}/merges/merge=0/state=schema")
        return HistoryState(root=root)

    # -- reading ---------------------------------------------------------
    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.wh.read(self.layer, self.name)

    def _merge_name(self, merge_id: int | str = "") -> str:
        return f"{self.layer}__{self.name}__m{merge_id}"

    def open_versions(self, st: HistoryState | None) -> DataFrame:
        """The open versions; an error when their recorded folder is gone."""
        if st is None or st.open_merge is None:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(f"{st.root}/merges/merge={st.open_merge}/state={OPEN}")
        if self.buckets and self.wh.exists(WORK_LAYER, self._merge_name(st.open_merge)):
            t = self.wh.read(WORK_LAYER, self._merge_name(st.open_merge))
            return t.filter(F.col(STATE) == F.lit(OPEN)).select(*self.columns, *match_columns(self.key))
        return stored

    # -- writing ---------------------------------------------------------
    def _write_merge(self, rows: DataFrame, st: HistoryState, merge_id: int) -> int | None:
        """Write one merge's versions (with ``state``) under ``merges/merge=<id>``.

        Returns the merge's id if it has open versions, else None.
        """
        if self.buckets:
            self.wh.ensure_layer(WORK_LAYER)
            keys = match_columns(self.key)
            out = rows if all(k in rows.columns for k in keys) else with_match_columns(rows, self.key)
            (
                out.select(*self.columns, *keys, STATE)
                .write.partitionBy(STATE)
                .bucketBy(self.buckets, *keys)
                .sortBy(*keys)
                .option("path", f"{st.root}/merges/merge={merge_id}")
                .option("compression", CODEC)
                .saveAsTable(self.wh.qualified(WORK_LAYER, self._merge_name(merge_id)))
            )
        else:
            (
                rows.select(*self.columns, STATE)
                .withColumn("merge", F.lit(merge_id))
                .write.mode("append")
                .partitionBy("merge", STATE)
                .option("compression", CODEC)
                .parquet(f"{st.root}/merges")
            )
        written = self.spark.read.parquet(f"{st.root}/merges").filter((F.col("merge") == merge_id) & (F.col(STATE) == OPEN))
        return merge_id if written.take(1) else None

    def merge(self, source: DataFrame, merge_ts: str) -> DataFrame:
        """Merge ``source`` (one row per key) at ``merge_ts`` and publish."""
        st = self.state() or self._new_state()
        if st.last_merge_ts and merge_ts < st.last_merge_ts:
            raise MergeOrderError(f"merge at {merge_ts} is earlier than the last merge at {st.last_merge_ts}")
        keys = match_columns(self.key)
        src = source.select(*[c for c in [*self.columns, *keys] if c in source.columns and c not in self.derived])
        if not all(k in src.columns for k in keys):
            src = with_match_columns(src, self.key)
        if st.open_merge is None:
            at = run_timestamp(merge_ts)
            new = {"updated_at": at, "valid_from": at, "valid_to": F.lit(None).cast("timestamp_ntz"), STATE: F.lit(OPEN)}
            merged = src.withColumns(new)
        else:
            opened = self.open_versions(st).drop(*self.derived)
            if not all(k in opened.columns for k in keys):
                opened = with_match_columns(opened, self.key)
            merged = merge_versions(opened, src, merge_ts, self.key, self.tracked, match_on=keys)
        merged = merged.withColumns(self.derived)
        merge_id = (uuid.uuid4().int >> 72) or 1
        opened_by = self._write_merge(merged, st, merge_id)
        new = HistoryState(st.root, st.merges + [merge_id], opened_by, merge_ts)
        self._commit(new)
        return self.read()

    def replace(self, versions: DataFrame, last_merge_ts: str) -> DataFrame:
        """Publish a complete set of versions (for example a rebuild over
        many runs) as the new history, all or nothing."""
        st = self._new_state()
        merge_id = (uuid.uuid4().int >> 72) or 1
        state = F.when(F.col("valid_to").isNull(), F.lit(OPEN)).otherwise(F.lit(CLOSED))
        opened_by = self._write_merge(versions.select(*self.columns).withColumn(STATE, state), st, merge_id)
        self._commit(HistoryState(st.root, [merge_id], opened_by, last_merge_ts))
        return self.read()

    def add_closed(self, versions: DataFrame) -> DataFrame:
        """Add closed versions as a batch of their own; those that the table
        has already (by ``scd_id``) are left out, so a repeat adds nothing."""
        new = versions.join(self.read().select("scd_id"), "scd_id", "left_anti").select(*self.columns)
        st = self.state() or self._new_state()
        merge_id = (uuid.uuid4().int >> 72) or 1
        self._write_merge(new.withColumn(STATE, F.lit(CLOSED)), st, merge_id)
        self._commit(HistoryState(st.root, st.merges + [merge_id], st.open_merge, st.last_merge_ts))
        return self.read()

    def rewrite_closed(self, keep_condition) -> DataFrame:
        """Rewrite the closed versions, keeping those matching
        ``keep_condition``; open versions stay as they are."""
        st = self.state()
        if st is None:
            return self.read()
        closed = self.read().filter(F.col("valid_to").isNotNull()).filter(keep_condition)
        merge_id = (uuid.uuid4().int >> 72) or 1
        self._write_merge(closed.withColumn(STATE, F.lit(CLOSED)), st, merge_id)
        self._commit(HistoryState(st.root, [merge_id], st.open_merge, st.last_merge_ts))
        return self.read()

    def compact(self) -> DataFrame:
        """Rewrite every closed version into one batch, so a long-lived
        history reads one folder of closed versions; rows are unchanged."""
        return self.rewrite_closed(F.lit(True))

    def drop(self) -> None:
        """Drop the published history (and its per-merge tables); the next
        merge starts a new baseline. Files stay where they are."""
        prefix = self._merge_name()
        if self.spark.catalog.databaseExists(self.wh.db(WORK_LAYER)):
            for t in self.spark.catalog.listTables(self.wh.db(WORK_LAYER)):
                if t.name.startswith(prefix):
                    self.wh.drop(WORK_LAYER, t.name)
        self.wh.drop(self.layer, self.name)
