"""The text operators over the tables of a data folder."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import encoding_digests
from cohortlens.llm.common import read_table
from cohortlens.llm.licenses import find_licenses
from cohortlens.llm.lines import drop_repeated_lines
from cohortlens.llm.packing import packed_documents
from cohortlens.llm.pii import find_personal_data
from cohortlens.llm.quality import quality_report
from cohortlens.llm.secrets import find_secrets
from cohortlens.llm.simhash import near_duplicate_groups
from cohortlens.llm.urls import judge_urls
from cohortlens.llm.vector_codes import compress_vectors
from cohortlens.llm.vectors import nearest_neighbours


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that an earlier place in the corpus already holds."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "row.text")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def sequence_packing(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    packed = packed_documents(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json", tokenizers))
    return packed.drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding_digests(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken", tokenizers))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken", tokenizers))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block, for the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's short code and its error, beside the error of all vectors of its label."""
    found = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    coded = found.codes.select("row.vec_id", "row.label", F.array_join(digits, "").alias("code"), "error")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
