"""Stored layer tables: full refresh with a staged write, and reading back.

A refresh never overwrites files in place. It writes the new content to a
fresh version folder, checks the write, and only then points the catalog
table at that folder (``CREATE TABLE`` or ``ALTER TABLE ... SET LOCATION``).
Readers therefore see either the old complete table or the new complete
table; a failed or interrupted write leaves the old one readable, and a rerun
simply writes another version. Old version folders are left in place for the
retention process of the storage that holds them.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")
_NEXT, _PREVIOUS = "__next", "__previous"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def namespaces_of(root: str) -> dict[str, str]:
    """Catalog namespaces that only the warehouse in this folder uses, named for a digest of its path."""
    own = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return {layer: f"{layer}_{own}" for layer in LAYERS + ("audit",)}


@dataclass
class Staged:
    """A written version of a table that readers don't see yet."""

    layer: str
    name: str
    version: str
    rows: DataFrame


@dataclass
class Warehouse:
    """A warehouse rooted in a shared folder, one catalog namespace per layer.

    ``namespaces`` maps a layer to its catalog namespace. By default these are
    the plain layer names, for the one live warehouse of a catalog; others
    take ``namespaces_of`` their folder. A catalog table that is stored outside
    the folder belongs to another warehouse and is neither read nor changed.
    """

    spark: SparkSession
    root: str
    namespaces: dict[str, str] = field(default_factory=lambda: {layer: layer for layer in LAYERS + ("audit",)})

    def qualified(self, layer: str, name: str) -> str:
        return f"{_quote(self.namespaces[layer])}.{_quote(name)}"

    def ensure_namespaces(self) -> None:
        for layer, ns in self.namespaces.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(ns)}")

    def exists(self, layer: str, name: str) -> bool:
        there = lambda n: self.spark.catalog.tableExists(f"{self.namespaces[layer]}.{n}")
        if not there(name):
            if not there(name + _PREVIOUS):
                return False
            # A refresh with other columns stopped between its two renames.
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, name + _PREVIOUS)} RENAME TO {self.qualified(layer, name)}")
        stored, root = (urlparse(p).path.rstrip("/") for p in (self.location(layer, name), self.root))
        if not stored.startswith(f"{root}/"):
            raise RuntimeError(f"{self.qualified(layer, name)} is stored in {stored}, outside this warehouse's {root}")
        return True

    def table(self, layer: str, name: str, columns: list[str] | None = None) -> DataFrame:
        """A stored table, whole or only some columns."""
        if not self.exists(layer, name):
            raise LookupError(f"no table {self.qualified(layer, name)}")
        df = self.spark.table(self.qualified(layer, name))
        return df.select(*columns) if columns else df

    def location(self, layer: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def stage(self, df: DataFrame, layer: str, name: str) -> Staged:
        """Write ``df`` as the next version of a table, which nobody reads before ``publish``."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.namespaces[layer])}")
        version = f"{self.root.rstrip('/')}/{layer}/{name}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(version)
        written = self.spark.read.parquet(version)
        if list(written.columns) != list(df.columns):
            raise RuntimeError(f"staged version of {layer}.{name} has columns {written.columns}")
        return Staged(layer, name, version, written)

    def publish(self, staged: Staged) -> None:
        """Make a staged version the table's content."""
        self._point_at(staged.layer, staged.name, staged.version, staged.rows)

    def full_refresh(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace a table's content with ``df``; returns the number of rows written.

        The namespace and table are created when missing. Rows are counted
        from the staged files' Parquet footers, which also proves the new
        version readable before the table is switched to it.
        """
        staged = self.stage(df, layer, name)
        rows = staged.rows.count()
        self.publish(staged)
        return rows

    def _point_at(self, layer: str, name: str, version: str, written: DataFrame) -> None:
        table = self.qualified(layer, name)
        if self.exists(layer, name):
            current = self.spark.table(table).schema
            if current == written.schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
                self.spark.sql(f"REFRESH TABLE {table}")
                return
        # The new table is complete before the old one gives way to it.
        new, old = (self.qualified(layer, name + end) for end in (_NEXT, _PREVIOUS))
        self.spark.sql(f"DROP TABLE IF EXISTS {new}")
        self.spark.sql(f"CREATE TABLE {new} ({written.schema.toDDL()}) USING parquet LOCATION '{version}'")
        if self.exists(layer, name):
            self.spark.sql(f"DROP TABLE IF EXISTS {old}")
            self.spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
        self.spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
        self.spark.sql(f"DROP TABLE IF EXISTS {old}")

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows to a table that only grows (audit logs)."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.namespaces[layer])}")
        path = f"{self.root.rstrip('/')}/{layer}/{name}"
        df.write.mode("append").parquet(path)
        table = self.qualified(layer, name)
        if not self.exists(layer, name):
            ddl = df.schema.toDDL()
            self.spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{path}'")
            return
        self.spark.sql(f"REFRESH TABLE {table}")
