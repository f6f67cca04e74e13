"""The load audit: one row per table a load attempted."""

from __future__ import annotations

import time
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = ("run_id string, layer string, table_name string, rows bigint, rejects bigint, "
                "status string, error string, seconds double, as_of timestamp_ntz, "
                "error_class string, error_state string")
AUDIT_COLUMNS = ("layer", "table_name", "rows", "rejects", "status", "error", "seconds")


@dataclass
class AuditRow:
    layer: str
    table_name: str
    rows: int = 0
    rejects: int = 0
    status: str = "ok"
    error: str | None = None
    seconds: float = 0.0
    error_class: str | None = None
    error_state: str | None = None


def describe_error(exc: Exception) -> tuple[str, str, str | None]:
    """Message, class and SQL state of an error; Spark names both, other errors have only their type."""
    condition, state = (exc.getCondition(), exc.getSqlState()) if isinstance(exc, PySparkException) else (None, None)
    return f"{type(exc).__name__}: {exc}", condition or type(exc).__name__, state


@dataclass
class LoadAudit:
    """Audit rows of one run, kept on the driver (one per table, so bounded) until appended."""

    run_id: str
    as_of: str
    rows: list[AuditRow] = field(default_factory=list)

    @contextmanager
    def table(self, layer: str, table_name: str):
        """Time one table's load; a failure is recorded, then raised again."""
        row = AuditRow(layer, table_name)
        start = time.monotonic()
        try:
            yield row
        except Exception as exc:
            row.status, row.rows = "failed", 0
            row.error, row.error_class, row.error_state = describe_error(exc)
            raise
        finally:
            row.seconds = max(0.0, time.monotonic() - start)
            self.rows.append(row)

    def to_df(self, spark: SparkSession) -> DataFrame:
        data = [(self.run_id, r.layer, r.table_name, int(r.rows), int(r.rejects), r.status, r.error,
                 float(r.seconds), None, r.error_class, r.error_state) for r in self.rows]
        df = spark.createDataFrame(data, AUDIT_SCHEMA)
        return df.withColumn("as_of", F.lit(self.as_of).cast("timestamp_ntz"))
