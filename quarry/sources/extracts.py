"""Reading the raw extracts as stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import EXTRACTS, STORED_SCHEMAS


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str,
                 columns: list[str] | None = None) -> DataFrame:
    """One raw extract, whole or only some columns (so the scan reads only those).

    Known extracts are read with their defined schema, so no job is spent
    discovering it and a file with other columns fails at once.
    """
    reader = spark.read
    if name in STORED_SCHEMAS:
        reader = reader.schema(STORED_SCHEMAS[name])
    df = reader.parquet(extract_path(source_dir, name))
    return df.select(*columns) if columns else df


def read_extracts(spark: SparkSession, source_dir: str,
                  names: tuple[str, ...] = EXTRACTS) -> dict[str, DataFrame]:
    return {name: read_extract(spark, source_dir, name) for name in names}
