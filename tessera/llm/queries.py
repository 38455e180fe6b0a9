"""The corpus operators over a folder of tables, one function of (session, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (decontamination, mixing, packing, personal_data, quality, rules, secrets, simhash,
                         warc)
from tessera.sources.tables import read_table


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by credential patterns and by entropy."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the standard policy for every document."""
    return rules.rule_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicate_report(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and describe the records read back from them."""
    return warc.archive_report(read_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    return quality.quality_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by strict patterns and by boosted trees."""
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a corpus that interleaves its sources fairly."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with the tokenizer in the folder ``TOKENIZER_DIR``."""
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.packing_report(read_table(spark, folder, "documents"), tokenizer)
