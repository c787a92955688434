"""Writing a result once to the shared folder and reading it back.

Queries with side effects (printing, exporting) compute their result once,
store it under a fresh run folder and serve both the side effect and the
returned DataFrame from the stored copy; this also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import run_folder


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under a new run folder of ``job`` and return the stored copy."""
    path = run_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
