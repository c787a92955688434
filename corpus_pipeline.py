"""Prepares a folder's documents for training: rules, quality, near duplicates, benchmark passages, packing.

Each stage gets what the one before it kept. All but the last return documents as they came, with all columns.
Every row is judged by itself, also rows without an id or with the same id as others. Of repeated rows one stays, as near
duplicates of each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import queries
from rivulet.plans.materialize import stored
from rivulet.sources.tables import read_table


def _chosen(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents whose verdict by ``judge`` meets the condition.

    Verdicts are joined by each row's place in its file, behind its id so that keys sort like ids. Documents that
    are not read from files are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs.sparkSession, docs, "documents")
    place = F.concat_ws(":", F.lpad(F.col("doc_id").cast("string"), 20, "0"), "_metadata.file_name", "_metadata.row_index")
    rows = docs.select("*", place.alias("_row"))
    verdicts = judge(rows.withColumn("doc_id", F.col("_row")).drop("_row")).where(condition)
    return rows.join(verdicts.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that pass the base rules and are no outliers in their language and source."""
    return _chosen(docs, queries.ruled_documents, "kept")


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents more likely good than bad.

    The classes are learned from the labelled documents of the whole folder, since the rules leave few bad ones.
    """
    model = queries.quality_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return _chosen(docs, lambda rows: queries.scored_documents(rows, model), "predicted = 1")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return _chosen(docs, queries.near_duplicate_groups, "doc_id = component_id")


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents of which a twentieth or more is in benchmark items."""
    benchmark = read_table(spark, folder, "benchmark")
    return _chosen(docs, lambda rows: queries.benchmark_overlap(rows, benchmark), "not contaminated")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
