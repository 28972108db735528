"""Readers for source tables and files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aislewise.sources.schemas import SOURCE_SCHEMAS


class SourceTables:
    """Source tables of one folder (``<folder>/<name>.parquet``) read with their declared schemas.

    Reads are lazy; Spark prunes columns and pushes filters into each Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    def register_views(self, names: Sequence[str]) -> None:
        """Expose tables to SQL as temporary views under their own names."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a catalog table, optionally projecting to ``columns`` (pruned at the scan)."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def read_file(spark: SparkSession, path: str, fmt: str = "auto",
              schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Read headed CSV or Parquet; ``fmt='auto'`` takes the format from the extension.

    A declared schema is applied when given; CSV otherwise reads every column as text (types are
    inferred only on explicit request through ``inferSchema='true'``).
    """
    if fmt == "auto":
        lowered = path.lower().rstrip("/")
        fmt = "csv" if lowered.endswith((".csv", ".csv.gz")) else "parquet"
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        opts = {"header": "true", **options}
        return reader.options(**opts).csv(path)
    if fmt == "parquet":
        return reader.options(**options).parquet(path)
    return reader.format(fmt).options(**options).load(path)
