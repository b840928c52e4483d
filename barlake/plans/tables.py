"""Publishing tables into named layers, all or nothing.

Each layer is a catalog database; each table is an external Parquet table.
A publish writes the new rows into a fresh folder and only then points the
table at it (``ALTER TABLE ... SET LOCATION``, one catalog operation). A job
that fails or is stopped before that point leaves the previous table whole
and readable; readers never see part of a load. Plain Parquet cannot update
rows in place, and overwriting a path that is being read deletes it first, so
this swap is how every table here is replaced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import new_workspace


#: Compression of all stored files; version ids take half the room they take with Spark's default.
CODEC = "zstd"
#: Layer of intermediate tables; it is never listed or copied.
WORK_LAYER = "work"
#: Property of a view over stored rows of its own (a history), which counts as a table.
STORED_ROOT = "barlake.root"


class EmptyLoadError(RuntimeError):
    """A load produced no rows and empty loads were not allowed."""


@dataclass(frozen=True)
class Published:
    layer: str
    name: str
    kind: str  # 'table' or 'view'


def layer_name(configured: str | None) -> str:
    """A model's layer: its configured name trimmed and used without any
    prefix, or ``raw`` when none is configured."""
    if configured is None or not configured.strip():
        return "raw"
    return configured.strip()


def _q(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class Warehouse:
    """Named layers of tables and views under one root folder.

    A layer is a catalog database. ``namespace`` is prefixed to the database
    names, so several warehouses can live in one catalog; the default
    warehouse of a deployment uses no prefix and its layers are the plain
    layer names (``raw``, ``staging``, ``analytics``, ``snapshots``).
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A private warehouse in a new folder under the cluster's shared
        folder, with its own database prefix."""
        root = new_workspace(spark, label)
        return cls(spark, root, namespace=f"{label}_{root.rsplit('-', 1)[-1]}_")

    # -- names -------------------------------------------------------------
    def db(self, layer: str) -> str:
        """The catalog database holding a layer."""
        return f"{self.namespace}{layer_name(layer)}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{_q(self.db(layer))}.{_q(name)}"

    def ensure_layer(self, layer: str) -> str:
        layer = layer_name(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(self.db(layer))} LOCATION '{self.root}/{layer}.db'")
        return layer

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db(layer)}.{name}")

    def _kind(self, layer: str, name: str) -> str:
        return self.spark.catalog.getTable(f"{self.db(layer)}.{name}").tableType

    def new_location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer_name(layer)}/{name}/v-{uuid.uuid4().hex}"

    # -- publish -----------------------------------------------------------
    def write_files(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write rows into a fresh folder; nothing is published yet."""
        path = self.new_location(layer, name)
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def point_table(self, layer: str, name: str, path: str, columns: str = "") -> DataFrame:
        """Make ``layer.name`` read the files at ``path`` (atomic swap).

        ``columns`` declares a new table's columns where the files hold more.
        """
        layer = self.ensure_layer(layer)
        fq = self.qualified(layer, name)
        if self.exists(layer, name) and self._kind(layer, name) == "VIEW":
            self.spark.sql(f"DROP VIEW {fq}")
        if self.exists(layer, name):
            self.spark.sql(f"ALTER TABLE {fq} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {fq}")
        else:
            declared = f"({columns})" if columns else ""
            self.spark.sql(f"CREATE TABLE {fq} {declared} USING parquet LOCATION '{path}'")
        return self.spark.table(fq)

    def publish(self, df: DataFrame, layer: str, name: str, allow_empty: bool = True) -> DataFrame:
        """Replace ``layer.name`` with the rows of ``df``, all or nothing.

        With ``allow_empty=False`` an empty result raises ``EmptyLoadError``
        and the previous table stays published.
        """
        path = self.write_files(df, layer, name)
        if not allow_empty:
            written = self.spark.read.parquet(path)
            if written.limit(1).count() == 0:
                raise EmptyLoadError(f"{layer}.{name}: the load has no rows; previous table kept")
        return self.point_table(layer, name, path)

    def publish_view(self, select_sql: str, layer: str, name: str) -> DataFrame:
        """Publish a query as a view, re-evaluated on every read."""
        layer = self.ensure_layer(layer)
        fq = self.qualified(layer, name)
        if self.exists(layer, name) and self._kind(layer, name) != "VIEW":
            self.spark.sql(f"DROP TABLE {fq}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {fq} AS {select_sql}")
        return self.spark.table(fq)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def drop(self, layer: str, name: str) -> None:
        """Drop a table or view if present. Tables are external, so their
        files stay where they are."""
        if not self.exists(layer, name):
            return
        what = "VIEW" if self._kind(layer, name) == "VIEW" else "TABLE"
        self.spark.sql(f"DROP {what} IF EXISTS {self.qualified(layer, name)}")

    def layers(self) -> list[str]:
        """Layers of this warehouse that exist in the catalog."""
        out = []
        for d in self.spark.catalog.listDatabases():
            if d.name.startswith(self.namespace) and (self.namespace or d.name != "default"):
                out.append(d.name[len(self.namespace):])
        return sorted(out)

    def properties(self, layer: str, name: str) -> dict[str, str]:
        """The properties of a published table or view."""
        return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect()}

    def _holds_rows(self, layer: str, table) -> bool:
        """True for tables, and for histories: views over version files of their own."""
        return table.tableType != "VIEW" or STORED_ROOT in self.properties(layer, table.name)

    def list_tables(self, layer: str | None = None) -> DataFrame:
        """Published objects as ``layer, name, kind``, read from the catalog.

        ``kind`` is ``view`` for a query over other tables and ``table`` for
        stored rows, histories included.
        """
        rows = []
        for lay in [layer_name(layer)] if layer else self.layers():
            if lay == WORK_LAYER or not self.spark.catalog.databaseExists(self.db(lay)):
                continue
            for t in self.spark.catalog.listTables(self.db(lay)):
                if t.isTemporary:
                    continue
                rows.append((lay, t.name, "table" if self._holds_rows(lay, t) else "view"))
        return self.spark.createDataFrame(rows, "layer string, name string, kind string")

    def copy_layer(self, source_layer: str, target_layer: str) -> DataFrame:
        """Copy every table of one layer, histories included, into another
        layer under the same names; views over other tables stay out and the
        source stays. Returns ``layer, name, n_rows``."""
        out = []
        src = layer_name(source_layer)
        for t in self.spark.catalog.listTables(self.db(src)):
            if t.isTemporary or not self._holds_rows(src, t):
                continue
            copied = self.publish(self.read(src, t.name), target_layer, t.name)
            out.append((layer_name(target_layer), t.name, count_rows(copied)))
        return self.spark.createDataFrame(out, "layer string, name string, n_rows bigint")


def count_rows(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])
