"""Prepare a corpus for training: filter, remove duplicates and secrets, and pack into sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, base_dir) and
returns the documents for the next one; the last returns pieces of training
sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import packing, passages, reports, secrets, simhash, toxicity
from cumulus.session import run_dir
from cumulus.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ by two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of 35 or more words that occur more than once."""
    cut = passages.drop_repeated_passages(docs)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row_.n_chars"))}
    return cut.select(*[changed.get(c, F.col(f"row_.`{c}`")).alias(c) for c in docs.columns])


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with passwords, keys and other random strings masked."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents placed in training sequences, with their token ids."""
    return packing.pack_documents(docs, reports.tokenizer_file(reports.PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read by the next."""
    docs = read_table(spark, base_dir, "documents")
    path = run_dir(spark, "corpus_pipeline")
    for k, (name, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{path}/{k}_{name}")
        docs = spark.read.parquet(f"{path}/{k}_{name}")
    return docs
