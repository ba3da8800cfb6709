"""Cleaning of a document corpus, from raw texts to packed training sequences.

Every stage is a function of (spark, docs, folder) on the columns of the documents table; its
result is written and read again before the next one begins. folder holds further tables that a
stage may need, such as labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import default_tokenizer
from quayside.llm.packing import pack_texts, piece_digests
from quayside.llm.passages import remove_repeats
from quayside.llm.simhash import near_duplicates
from quayside.llm.storage import stored
from quayside.llm.toxicity import score

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scores = score(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(scores.where("predicted = 1"), "doc_id", "left_anti").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id"), "doc_id", "left_anti").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that repeat; those of which nothing is left go."""
    kept = remove_repeats(docs.select(COLUMNS), keep_spacing=True)
    kept = kept.where("n_removed = 0 OR n_removed < n_words")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return piece_digests(pack_texts(docs, default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
