"""What every source string said over time, from all revisions of its file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.functions.jsondoc import KIND_STRING
from catalogflow.operators.catalog import flatten_documents
from catalogflow.operators.diff import EMPTY_OBJECT_TEXT

CHANGED = "changed"
REMOVED = "removed"


def source_history(revisions: DataFrame) -> DataFrame:
    """One row for each unbroken run of revisions in which a key has the same text.

    Revisions count once, in order of their versions; those that are no JSON object
    don't count at all. Output: file_name, key, value, first_version and valid_from
    (the run's first revision), next_version and valid_to (the first one after it,
    null while the text stands) and ended: 'changed' where the key then has another
    text, 'removed' where it has none.
    """
    revision = ["file_name", "version", "rev_id", "committed_at"]
    once = revisions.dropDuplicates(["rev_id"]).select(*revision, "body")
    text = F.when(F.col("kind") == KIND_STRING, F.col("value")).alias("value")
    leaves = materialize(flatten_documents(once, revision).select(*revision, "key", text))
    # An object with a member has a leaf, so only empty ones must be looked for.
    empty = once.where(F.col("body").rlike(EMPTY_OBJECT_TEXT)).select(*revision)
    by_version = Window.partitionBy("file_name").orderBy("version", "rev_id")
    steps = leaves.select(*revision).distinct().union(empty).select(
        *revision, F.row_number().over(by_version).alias("n"),
        F.lead("version").over(by_version).alias("next_version"), F.lead("committed_at").over(by_version).alias("valid_to"),
    )
    texts = leaves.where("value is not null").select("file_name", "rev_id", "key", "value").join(steps, ["file_name", "rev_id"])
    of_key = Window.partitionBy("file_name", "key").orderBy("n")
    goes_on = (F.lag("n").over(of_key) == F.col("n") - 1) & (F.lag("value").over(of_key) == F.col("value"))
    runs = texts.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn(
        "is_text_next", F.coalesce(F.lead("n").over(of_key) == F.col("n") + 1, F.lit(False))
    ).withColumn("run", F.sum("starts").over(of_key))
    ends = F.max_by(F.struct("next_version", "valid_to", "is_text_next"), "n").alias("last")
    found = runs.groupBy("file_name", "key", "run").agg(
        F.first("value").alias("value"), F.min_by(F.struct("version", "committed_at"), "n").alias("first"), ends
    )
    return found.select(
        "file_name", "key", "value", F.col("first.version").alias("first_version"), F.col("first.committed_at").alias("valid_from"),
        "last.next_version", "last.valid_to",
        F.when(F.col("last.next_version").isNotNull(), F.when(F.col("last.is_text_next"), F.lit(CHANGED)).otherwise(F.lit(REMOVED))).alias("ended"),
    )
