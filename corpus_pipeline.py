"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet in the shared work folder,
so a lost executor or a restart repeats one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.common import read_table, staged
from cohortlens.llm.lines import drop_repeated_lines
from cohortlens.llm.packing import packed_documents
from cohortlens.llm.pii import mask_personal_data
from cohortlens.llm.quality import keep_good
from cohortlens.llm.queries import vocabulary_file
from cohortlens.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that stand earlier in the corpus."""
    return drop_repeated_lines(docs).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mask_pii(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's tokens and their place in training sequences."""
    # Executors also hold the memory of other stages, so the word list is small and short-lived.
    return packed_documents(docs, vocabulary_file("byte_bpe_50k.json"), max_known=100_000, keep_words=False)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", dedup_lines),
    ("near-duplicate documents", dedup_documents),
    ("personal data", mask_pii),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
