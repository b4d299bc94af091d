"""Jobs over the tables of a data folder, one for each corpus operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import language, lines, mixing, neighbours, packing, quality, secrets, sharding, simhash, tokens, topk
from tillwise.sources.tables import read_table


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold credentials, and where."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    return language.language_report(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, and the counts behind it."""
    return quality.quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same."""
    return simhash.near_duplicate_report(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, and return each one's place in the files."""
    return tokens.token_file_report(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus, give or take two edits."""
    return lines.line_report(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix with the set source weights takes."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of even size."""
    return sharding.shard_report(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner products with every fiftieth embedding."""
    return topk.product_report(read_table(spark, data_dir, "embeddings"))


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
