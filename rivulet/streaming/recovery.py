"""Rebuilding a lost table of running totals from the state that the stopped job saved."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from rivulet.sinks import tables


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``word, count`` as the job's last finished micro-batch left them in its checkpoint.

    Reading changes nothing, so the job can resume from the same checkpoint.
    """
    return spark.read.format("statestore").load(checkpoint).select("key.word", "value.count")


def restore_totals(spark: SparkSession, checkpoint: str, table_root: str) -> None:
    """Stores the saved totals as the job's table under ``table_root``; the job goes on with it when it resumes."""
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    tables.replace_all(saved_totals(spark, checkpoint), table_root, stream)
