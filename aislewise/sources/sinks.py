"""Sinks: tables, views, headed CSV exports, and the catalog utilities around them."""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings that make an export read back to the same rows: RFC-4180 quoting (a quote is
# escaped by doubling it), no trimming of leading or trailing spaces, empty field = NULL, empty
# string = "", multi-line values allowed, and unambiguous date and timestamp formats.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
# On read, a quoted empty field ("") arrives as this marker and is turned back into an empty
# string, since an unquoted empty field (NULL) and "" would otherwise both read as NULL.
_EMPTY_MARK = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}


def _fresh(location_root: str, name: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{location_root.rstrip('/')}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, name: str, location_root: str,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Create or replace catalog table ``name`` with the rows of ``df`` and return it read back.

    Data goes to a new folder under ``location_root`` on every call, so replacing the table never
    deletes or appends to the files of an earlier run; the catalog entry is what is replaced. The
    result is read from the written folder itself, so a temporary view of the same name cannot
    stand in for it.
    """
    spark = df.sparkSession
    location = _fresh(location_root, name)
    (df.write.format("parquet").mode("overwrite").option("path", location).saveAsTable(name))
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
    return spark.read.parquet(location)


def write_parquet(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back (a lineage cut)."""
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)


def export_csv(df: DataFrame, location: str) -> str:
    """Export as headed CSV (one part file per partition) to a new folder; returns the folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(location)
    return location


def read_csv_export(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with declared types."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(location)
    return _restore_empty(df)


def _restore_empty(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def materialize(df: DataFrame, name: str, kind: str = "table", ttl_hours: int | None = 7,
                location_root: str | None = None) -> DataFrame:
    """Create or replace a table, view or temporary view from a query result.

    Tables are marked to expire: ``expires_at`` (UTC, creation + ``ttl_hours``) and ``ttl_hours``
    are recorded as table properties. Spark does not enforce the expiry; a catalog clean-up job
    reads the property.
    """
    if kind == "temp_view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "view":
        df.createOrReplaceGlobalTempView(name)
        return df.sparkSession.table(f"global_temp.{name}")
    if kind != "table":
        raise ValueError(f"kind must be 'table', 'view' or 'temp_view', not {kind!r}")
    if location_root is None:
        raise ValueError("a table needs a location_root")
    props = None
    if ttl_hours is not None:
        created = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        expires = created + _dt.timedelta(hours=ttl_hours)
        props = {"created_at": created.isoformat(), "expires_at": expires.isoformat(),
                 "ttl_hours": str(ttl_hours)}
    return write_table(df, name, location_root, properties=props)


def copy_table(df: DataFrame, name: str, location_root: str) -> DataFrame:
    """Full copy of a table's rows into table ``name``; a rerun replaces, never appends."""
    return write_table(df, name, location_root)


_UNSAFE_RUN = re.compile(r"[\W_]+")


def safe_column_names(names: Sequence[str]) -> list[str]:
    """Rewrite each run of non-word characters or underscores to one ``_``, keeping case.

    Raises ``ValueError`` when two names collide after the rewrite.
    """
    new = [_UNSAFE_RUN.sub("_", n) for n in names]
    seen: dict[str, str] = {}
    for old, nn in zip(names, new):
        if nn.lower() in seen:
            raise ValueError(f"columns {seen[nn.lower()]!r} and {old!r} both become {nn!r}")
        seen[nn.lower()] = old
    return new


def load_table(spark: SparkSession, source: str | DataFrame, name: str, location_root: str,
               if_exists: str = "replace", schema: T.StructType | None = None,
               fmt: str = "auto") -> DataFrame:
    """Load a file (headed CSV or Parquet) or a DataFrame into table ``name`` with safe headers.

    ``schema`` gives the types of the rewritten columns, by position. ``if_exists`` is ``fail``,
    ``replace`` or ``append``.
    """
    from aislewise.sources.tables import read_file

    if isinstance(source, DataFrame):
        df = source
    elif fmt == "csv" or (fmt == "auto" and source.lower().rstrip("/").endswith(".csv")) or \
            fmt == "csv_folder":
        df = _restore_empty(spark.read.options(**CSV_READ_OPTIONS).csv(source))
    else:
        df = read_file(spark, source, fmt=fmt)
    df = df.toDF(*safe_column_names(df.columns))
    if schema is not None:
        if len(schema.fields) != len(df.columns):
            raise ValueError("schema and file have different column counts")
        df = df.select(*[F.col(c).cast(f.dataType).alias(c) for c, f in zip(df.columns, schema.fields)])
    exists = spark.catalog.tableExists(name)
    if if_exists == "fail" and exists:
        raise ValueError(f"table {name} exists")
    if if_exists == "append" and exists:
        df.write.mode("append").saveAsTable(name)
        return spark.read.table(name)
    if if_exists not in ("fail", "replace", "append"):
        raise ValueError("if_exists must be 'fail', 'replace' or 'append'")
    return write_table(df, name, location_root)


def file_manifest(spark: SparkSession, folder: str, contains: Sequence[str] = ()) -> DataFrame:
    """Files directly in ``folder`` whose name holds every substring (case-sensitive).

    Columns: name, size (bytes), modified (modification time). File contents are not read.
    """
    df = (spark.read.format("binaryFile").load(folder)
          .select(F.element_at(F.split("path", "/"), -1).alias("name"),
                  F.col("length").alias("size"),
                  F.col("modificationTime").alias("modified")))
    for part in contains:
        df = df.filter(F.col("name").contains(part))
    return df


def quick_view(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` rows of ``df`` with the table's total row count on each (``n_rows``). An empty
    table gives one row of nulls with the count 0."""
    total = df.agg(F.count("*").alias("n_rows"))
    return total.join(df.limit(n), how="left", on=F.lit(True)).select(*df.columns, "n_rows")


def run_sql(spark: SparkSession, statements: str | Sequence[str],
            args: dict | None = None) -> DataFrame | None:
    """Run SQL statements in order in this session and return the last statement's result."""
    if isinstance(statements, str):
        statements = [statements]
    result = None
    for stmt in statements:
        if stmt.strip():
            result = spark.sql(stmt, args=args) if args else spark.sql(stmt)
    return result
