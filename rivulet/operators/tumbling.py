"""Counts per tumbling (fixed, non-overlapping) interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.timing import bucket_index


def tumbling_counts(df: DataFrame, micros: Column, seconds: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``(*by, batch_id)``, ``batch_id`` being the index of the epoch-aligned interval."""
    return df.groupBy(*by, bucket_index(micros, seconds).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("count"))
