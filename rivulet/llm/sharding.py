"""Contiguous shards of nearly equal bytes, from global prefix sums of the sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.plans.materialize import stored


def balanced_shards(df: DataFrame, key: str, size: Column, shards: int, *more: Column) -> DataFrame:
    """Cuts the rows, in the order of ``key``, into ``shards`` runs of nearly equal total size.

    Only the key, the size and ``more`` are shuffled, once, into ranges of the key. The totals of the ranges give
    the bytes before each range, and a running sum inside a range gives those before each row. A row belongs
    to the shard in which its middle byte lies, so a shard is off its target by less than one row.

    Returns ``key``, ``size``, ``more``, ``shard`` and ``slot``, the row's place in its shard from 0. Null keys come
    first; rows with equal keys keep their stored order and may be split over ranges and shards, however many
    they are. Sizes must be 0 or more and not null. Without any bytes, all rows are in shard 0.
    An empty table gives an empty result.
    """
    spark = df.sparkSession
    rows = df.select(df[key].alias("key"), size.cast("long").alias("size"), *more,
                     F.monotonically_increasing_id().alias("_row"))
    ranged = rows.repartitionByRange("key", "_row").withColumn("_range", F.spark_partition_id())
    ranged = stored(spark, ranged, "shard-ranges")

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    starts = totals.select(
        "_range", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_all_bytes"))

    inside = Window.partitionBy("_range").orderBy("key", "_row")
    end = F.col("_bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    middle = end - F.col("size") / 2
    target = F.greatest(F.col("_all_bytes"), F.lit(1)) / F.lit(shards)
    placed = (
        ranged.join(F.broadcast(starts), "_range")  # a row per range
        .withColumn("shard", F.least(F.floor(middle / target), F.lit(shards - 1)).cast("int"))
        .withColumn("_at", F.col("_rows_before") + F.row_number().over(inside) - 1))
    placed = stored(spark, placed.drop("_bytes_before", "_rows_before", "_all_bytes"), "shard-places")
    first = placed.groupBy("shard").agg(F.min("_at").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")  # a row per shard
            .withColumn("slot", F.col("_at") - F.col("_first"))
            .select("key", "size", *[c for c in placed.columns if c not in
                                     ("key", "size", "shard", "_row", "_range", "_at")], "shard", "slot"))
