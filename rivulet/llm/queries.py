"""The operators applied to a folder of stored tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import ngrams
from rivulet.llm.alignment import align
from rivulet.llm.configurations import pack_whole
from rivulet.llm.discriminant import Discriminant, fit_quality, quality_scores
from rivulet.llm.grammar import read_token_files, write_token_files
from rivulet.llm.language import fit_languages, predict_languages
from rivulet.llm.outliers import quality_rules
from rivulet.llm.packing import pack
from rivulet.llm.simhash import near_duplicates
from rivulet.llm.sharding import balanced_shards
from rivulet.llm.verbatim import verbatim_matches, words_hit
from rivulet.llm.warc import read_archives, write_archives
from rivulet.session import run_folder
from rivulet.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def _tokenizer(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its key, as text, leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4096 tokens."""
    pieces = pack(docs, "doc_id", "text", _tokenizer(), END_ID)
    return pieces.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return packed_pieces(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents, in the order of their ids, to 40 shards of nearly equal bytes.

    A document counts with its bytes in UTF-8 and 16 more for its header.
    """
    docs = read_table(spark, folder, "documents")
    body = F.coalesce(docs["text"], F.lit(""))
    placed = balanced_shards(docs, "doc_id", F.octet_length(body) + 16, 40, F.crc32(body.cast("binary")).alias("text_crc32"))
    return placed.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of each document: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(docs, "doc_id", "text", shingle=4, distance=4).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents whose SimHash fingerprints are alike."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How many words of each document lie in passages of 13 words or more that are in a benchmark item.

    A document is contaminated if at least a twentieth of its words do. Items without an id count for that, but are not listed.
    """
    found = verbatim_matches(docs, "doc_id", "text", benchmark, "item_id", "text", window=13)
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda match: match["item"].cast("string")))))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Compares all documents with all benchmark items."""
    return benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def ruled_documents(docs: DataFrame) -> DataFrame:
    """The counts of each document, and whether the quality rules keep it."""
    found = quality_rules(docs, "doc_id", "text", "lang", "source")
    return found.select(F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "distance")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the quality rules to all documents."""
    return ruled_documents(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and reads these back.

    Equal pages are stored once: all but the one with the largest id become revisits, however short they are.
    """
    archives = run_folder(spark, "archives")
    index = write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html", archives, least_bytes=0)
    return read_archives(index, archives).select(
        F.col("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_model(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fits the quality classes to the labelled documents that are not held out."""
    return fit_quality(docs, "doc_id", "text", labels.where(~held_out("doc_id", 3, 1)), "quality")


def scored_documents(docs: DataFrame, model: Discriminant) -> DataFrame:
    """The quality score of each document, and 1 where it is at least a half."""
    found = quality_scores(docs, "doc_id", "text", model)
    return found.select(F.col("key").alias("doc_id"), held_out("key", 3, 1).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by the quality that a part of them is labelled with."""
    docs = read_table(spark, folder, "documents")
    return scored_documents(docs, quality_model(docs, read_table(spark, folder, "labels")))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of all documents, from texts alone, by those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out("doc_id", 4, 2)), "doc_id", "text", "lang")
    return predict_languages(docs, "doc_id", "text", model).select(
        F.col("key").alias("doc_id"), held_out("key", 4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score",
        "rejected")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files, in the order of their ids, and reads these back."""
    tokens = run_folder(spark, "tokens")
    written = write_token_files(read_table(spark, folder, "documents"), "doc_id", "text", _tokenizer(), END_ID, tokens)
    return read_token_files(written, tokens).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by a language model of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = ngrams.train(docs.where(~held_out("doc_id", 5, 1)), "text", run_folder(spark, "language-model"))
    return ngrams.score(docs, "doc_id", "text", model).select(
        F.col("key").alias("doc_id"), held_out("key", 5, 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), F.col("single_score").alias("base_score"), "score")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Aligns the tokens of a byte-level and of a sentencepiece vocabulary in all documents."""
    found = align(read_table(spark, folder, "documents"), "doc_id", "text", _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"),
                  F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256"))
    return found.select(F.col("key").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
                        "n_best", "count_sum", "groups_sha256")


def document_whole_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into as few training sequences as it can, cutting only those that are longer than one."""
    pieces = pack_whole(read_table(spark, folder, "documents"), "doc_id", "text", _tokenizer(), 1, F.crc32("ids").alias("ids_crc32"))
    return pieces.select(F.col("key").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
