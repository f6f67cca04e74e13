"""Stored tables made of parts, so that a load writes only the parts that changed.

Each part lies in a folder of its own that is written once and never changed. A small log
table lists every part ever stored; its newest entry for a part says where the part's
rows are now. A load writes its new parts first and then replaces the log, which is one
atomic switch: readers see all parts of a load or none, and a stop before the switch leaves
the table as it was. One load at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import Warehouse

_PART = "_part"


@dataclass
class PartTable:
    """A table of parts with columns ``schema`` (DDL); ``about`` names further columns that the log keeps of each part."""

    warehouse: Warehouse
    layer: str
    name: str
    schema: str
    about: str

    @property
    def columns(self) -> list[str]:
        return T.StructType.fromDDL(self.schema).fieldNames()

    @property
    def _log_name(self) -> str:
        return f"{self.name}_parts"

    @property
    def _log_schema(self) -> str:
        return f"version bigint, part string, folder string, {self.about}"

    def log(self) -> DataFrame:
        """Every part ever stored, with the version of the table that brought it."""
        if not self.warehouse.exists(self.layer, self._log_name):
            return self.warehouse.spark.createDataFrame([], self._log_schema)
        return self.warehouse.table(self.layer, self._log_name)

    def parts(self) -> dict[str, Row]:
        """The newest log entry of each part."""
        newest: dict[str, Row] = {}
        for entry in self.log().collect():
            if entry["part"] not in newest or newest[entry["part"]]["version"] < entry["version"]:
                newest[entry["part"]] = entry
        return newest

    def write(self, df: DataFrame, part: str | None = None) -> str:
        """Write rows to a new folder; nobody reads them before ``publish``.

        With ``part``, a column of part names, each part gets a folder below, found by ``folder_of``.
        Large parts are written by several tasks, small ones share a task.
        """
        folder = f"{self.warehouse.root.rstrip('/')}/{self.layer}/{self.name}/p-{uuid.uuid4().hex}"
        rows = df.select(*self.columns, *([F.col(part).alias(_PART)] if part else []))
        if part:
            rows.hint("rebalance", _PART).write.partitionBy(_PART).parquet(folder)
        else:
            rows.write.parquet(folder)
        return folder

    @staticmethod
    def folder_of(folder: str, part: str) -> str:
        return f"{folder}/{_PART}={part}"

    def publish(self, entries: Iterable[Mapping[str, Any]], keep_log: bool = True) -> None:
        """Switch to new parts: each entry gives part, folder (None for a part without rows) and the columns of ``about``.

        Parts without a new entry stay as they are; with ``keep_log`` off, they and the log so far go.
        """
        before = self.log().collect()
        version = max((e["version"] for e in before), default=0) + 1
        fields = T.StructType.fromDDL(self._log_schema).fieldNames()
        rows = [tuple(e) for e in before] if keep_log else []
        rows += [tuple({**e, "version": version}[f] for f in fields) for e in entries]
        self.warehouse.full_refresh(self.warehouse.spark.createDataFrame(rows, self._log_schema).coalesce(1),
                                    self.layer, self._log_name)

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """The rows of all parts, or of some."""
        parts = self.parts()
        names = parts if only is None else [name for name in only if name in parts]
        folders = [parts[name]["folder"] for name in names if parts[name]["folder"]]
        if not folders:
            return self.warehouse.spark.createDataFrame([], self.schema)
        return self.warehouse.spark.read.schema(self.schema).parquet(*folders)
