"""Named jobs over a folder of corpus tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.config import fresh_dir
from catalogflow.llm import embeddings, fingerprints, line_quality, mixing, passages, token_files, toxicity, word_pieces
from catalogflow.llm import exact_copies as exact
from catalogflow.llm import filter_audit as audit
from catalogflow.llm import personal_data as personal
from catalogflow.llm import piece_counts as counts
from catalogflow.llm.rows import free_name


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixing_margins() -> dict:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.text_topic(F.col("text"))}


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents that aren't held out."""
    return toxicity.fit(docs, labels.where(~toxicity.held_out("doc_id", 5, 0)), "toxic")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's token ids and of their decoded text."""
    return word_pieces.encode_texts(_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"), with_ids=False)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of all those with the same text."""
    return exact.exact_copies(_table(spark, folder, "documents")).drop("row_key")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, judged by its nearest labelled examples."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, folder, "labels")), evidence_col="evidence")
    return scored.select("doc_id", toxicity.held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def sampling_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be drawn for the target mix, and the draw."""
    docs = _table(spark, folder, "documents")
    return mixing.with_draws(docs, mixing_margins()).select("doc_id", f"{free_name(docs, 'draw')}.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the group of near copies each is in."""
    return fingerprints.near_copies(_table(spark, folder, "documents")).drop("row_key")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    found = personal.personal_data(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    sizes = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.PATTERNS]
    both = F.sort_array(F.concat("base", "found"))
    return found.select("doc_id", *sizes, F.sha2(personal.span_text(F.col("base")), 256).alias("base_sha256"), personal.span_text(both).alias("spans"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between near embeddings of one label, and the groups that they form."""
    return embeddings.near_vectors(_table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, judged line by line."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    out = toxicity.held_out("doc_id", 3, 1)
    model = line_quality.fit(docs, _table(spark, folder, "labels").where(~out), "quality")
    scored = line_quality.score_quality(docs, model)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return counts.count_pieces(_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold already, and a digest of the rest."""
    return passages.without_repeats(_table(spark, folder, "documents")).drop("kept")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every language, for each order they could run in."""
    masks = audit.failure_masks(_table(spark, folder, "documents"), F.col("lang"))
    return audit.order_report(masks, _table(spark, folder, "labels"))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in the written files, with a checksum of what is read there."""
    root = fresh_dir(spark, "tokens")
    written = token_files.write_tokens(_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"), root, end_id=2)
    return token_files.read_tokens(written, root)
