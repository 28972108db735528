"""Incremental, restartable copy of a growing table folder with Structured Streaming.

New files of the source are picked up oldest first and appended to the target by the file sink,
whose commit log and the query checkpoint make each source row land exactly once: a run that
stops (or loses executors) resumes from the last committed batch on restart, with nothing
doubled or lost. No watermark is used, so late rows (old sale dates, new load times) are kept.

The stream knows a copied file by its path alone. ``copy_folder`` notices files that were replaced or
removed since they were copied, and has the copy start again in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE = ["path", "length", "modificationTime"]
# Beyond the age of any file: the stream passes over files older than this before the newest one.
MAX_FILE_AGE = "100000d"


def _table_path(source_folder: str, table_file: str) -> str:
    # The braces make it a pattern, which a stream accepts for a single file as for a folder.
    return f"{source_folder.rstrip('/')}/{{{table_file}}}"


def copy_folder(spark: SparkSession, source_folder: str, table_file: str, root: str) -> str:
    """The folder under ``root`` for the target and checkpoint of the table's copy.

    It stays the same while files are only added to the table. Once a file that an earlier call has
    seen is gone, or has another length or modification time, it is a new one, so that the next copy
    is made from all present files; earlier folders are left as they are. The files seen are listed
    in ``root`` before they are copied, so an interrupted copy is judged like a finished one.
    """
    seen_files = f"{root}/files"
    present = spark.read.format("binaryFile").load(_table_path(source_folder, table_file)).select(*FILE)
    listed = present.withColumn("copy", F.lit(0))
    listed.limit(0).write.mode("ignore").parquet(seen_files)
    seen = spark.read.schema(listed.schema).parquet(seen_files)
    copy = seen.agg(F.max("copy")).first()[0] or 0
    seen = seen.where(F.col("copy") == copy)
    if copy == 0 or not seen.join(present, FILE, "left_anti").isEmpty():
        copy, new = copy + 1, present
    else:
        new = present.join(seen, FILE, "left_anti")
    new.withColumn("copy", F.lit(copy)).write.mode("append").parquet(seen_files)
    return f"{root}/copy-{copy}"


def incremental_copy(spark: SparkSession, source_folder: str, table_file: str,
                     schema: T.StructType, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     timeout_s: float | None = None) -> DataFrame:
    """Append every not-yet-copied file of the table ``table_file`` in ``source_folder`` to ``target``.

    The table is one file or a folder of part files; neighbours with similar names are not read.

    Runs with an available-now trigger: all files present at start are processed (in batches of
    ``max_files_per_trigger`` files when given), then the query stops. Returns the target read
    back through the sink's commit log. Raises ``TimeoutError`` when ``timeout_s`` runs out first,
    as the target is incomplete until a later run.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(_table_path(source_folder, table_file))
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", target)
             .trigger(availableNow=True).start())
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the copy did not finish within {timeout_s} s; the next run resumes it")
    return spark.read.schema(schema).parquet(target)
