"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next one's input. All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogflow.config import materialize
from catalogflow.llm import exact_copies, fingerprints, mixing, queries, toxicity, word_pieces


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that resemble labelled toxic ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, labels))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return fingerprints.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring documents to the target shares of source, language and topic; scarce ones repeat."""
    return mixing.repeat_to_targets(docs, queries.mixing_margins())


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return word_pieces.encode_texts(docs, queries.vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
