"""Writing intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.session import run_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage, so a lost executor costs only the tasks that were running on it.
    """
    spark = df.sparkSession
    folder = run_folder(spark, f"llm/{job}")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
