"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slicewise.llm import (
    exact_dedup, html_text, language_model, licenses, line_spread, mixing, near_dedup, near_vectors, packing, phrases,
    quality, token_alignment,
)
from slicewise.llm.common import read_table

TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return language_model.scored(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return mixing.mix_report(read_table(spark, source_dir, "documents"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return licenses.license_notices(read_table(spark, source_dir, "documents"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(read_table(spark, source_dir, "documents"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return html_text.extracted(read_table(spark, source_dir, "pages"))


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_spread.without_shared_lines(read_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces without their token ids."""
    return packing.packed_pieces(read_table(spark, source_dir, "documents"), tokenizer_path(), with_ids=False)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    groups = near_dedup.near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    groups = exact_dedup.exact_duplicates(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return near_vectors.near_vector_groups(read_table(spark, source_dir, "embeddings"))


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return token_alignment.alignment_report(spark, read_table(spark, source_dir, "documents"), tokenizer_path(), pieces)


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return phrases.collocations(read_table(spark, source_dir, "documents"))
