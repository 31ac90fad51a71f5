"""The operators over a folder of tables; each function takes ``(spark, sf_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the calibrated rules keep it."""
    from logtables.llm.quality import quality_report

    return quality_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def near_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    from logtables.llm.near_text import near_text_report

    return near_text_report(_table(spark, sf_dir, "documents"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets found in every document."""
    from logtables.llm.secrets import secret_report

    return secret_report(_table(spark, sf_dir, "documents"))


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    from logtables.llm.packing import packing_report

    return packing_report(_table(spark, sf_dir, "documents"))


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document and whether it decodes to the same text."""
    from logtables.llm.pieces import piece_report

    return piece_report(_table(spark, sf_dir, "documents"))


def sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot."""
    from logtables.llm.shards import sharded_documents

    return sharded_documents(_table(spark, sf_dir, "documents"))


def language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    from logtables.llm.language import language_report

    return language_report(_table(spark, sf_dir, "documents"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place and checksum in flat token files."""
    from logtables.llm.token_files import token_file_report

    return token_file_report(_table(spark, sf_dir, "documents"))
