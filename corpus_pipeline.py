"""From raw documents to a training corpus, in five stages.

Each stage takes all documents that the one before it kept.  Its result is
written to the shared folder and read from there by the next, so a lost
executor never costs more than the stage that is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.mixing import mix_sources
from tessera.llm.quality import keep_good
from tessera.llm.secrets import redact_secrets
from tessera.llm.simhash import drop_near_duplicates
from tessera.session import area_path
from tessera.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in the texts by a mark; all documents stay."""
    return redact_secrets(docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its slot and position in the mixed corpus."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("secret redaction", hide_secrets),
    ("source mixing", interleave_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the result lies in the shared folder."""
    docs = read_table(spark, folder, "documents")
    place = area_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
