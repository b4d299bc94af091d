"""Turn a documents table into packed training sequences, in stages that are each written and read again.

    from corpus_pipeline import run
    run(spark, "s3://bucket/corpus").write.parquet("s3://bucket/sequences")

Each stage takes what the one before kept.  All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import jobs, language, lines, mixing, packing, simhash
from tillwise.llm.tables import stored
from tillwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the table labels."""
    model = language.fit(docs)
    # As one column, the rows keep their own names apart from those of the result.
    rows = docs.select("text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"))
    kept = language.identify(rows, model).where("not rejected")
    return kept.select(*[F.col("text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of each text that repeat an earlier line of the corpus; all documents stay."""
    kept = lines.without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(*[f"`{c}`" for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = simhash.near_duplicates(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source up to its target, some more than once."""
    return mixing.take_mix(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("new_lines", new_lines),
    ("one_of_each", one_of_each),
    ("weighted_sources", weighted_sources),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the pieces of documents and their places in sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
