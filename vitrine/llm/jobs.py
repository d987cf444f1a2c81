"""The corpus operators applied to the tables of one folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (decontamination, exact_dedup, language_model, license_notices, main_text, near_dedup,
                         packing, quality, secrets, source_mix, toxicity)
from vitrine.sources.tables import read_table


def _fold(folds: int = 5) -> Column:
    """A fixed fifth of the documents for each value, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out of training."""
    held_out = F.coalesce(_fold() == 1, F.lit(False))
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), held_out)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials, keys and random-looking strings in documents."""
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"), usable=_fold() != 0)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.grade_texts(docs, quality.train_grades(docs, read_table(spark, tables_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are 80 percent alike."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=80)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_pages(read_table(spark, tables_dir, "pages"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text apart from the case of A-Z."""
    return exact_dedup.sort_copies(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices that documents hold."""
    return license_notices.find_notices(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document; documents labelled good are drawn first."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"),
                                  weights=source_mix.label_weights(read_table(spark, tables_dir, "labels")))
