"""Exact copies of texts, found by merging sorted runs of digests in a tree.

Every task digests its texts and folds them into a run: one row per digest,
sorted, with the identifier to keep and the number of rows behind it. Runs then
meet in rounds. In each round ``fan_in`` runs are exchanged, slice by slice of
the digest space, and merged into one, again keeping one row per digest. A text
that a third of all rows share so reaches any task at most ``fan_in`` times per
slice, and no task ever holds a whole run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.llm.rows import remove_rows, row_key

FAN_IN = 16
ROUNDS = 2
KEYS = ["run", "digest", "n_bytes"]


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per (run, digest, length) of sorted input, largest id and row count.

    The last row waits for the next batch, where its digest may go on.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([last, table]) if last is not None else table
        merged = table.group_by(KEYS, use_threads=False).aggregate([("keep_id", "max"), ("group_size", "sum")])
        merged = merged.rename_columns([*KEYS, "keep_id", "group_size"]).select(batch.schema.names).cast(batch.schema)
        last = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if last is not None:
        yield from last.to_batches()


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN, rounds: int = ROUNDS) -> DataFrame:
    """Merge runs (run, digest, n_bytes, keep_id, group_size) until one is left.

    Lengths are compared beside digests at every level, so that texts are only
    ever merged when both agree.
    """
    runs = runs.withColumn("run", F.pmod("run", F.lit(fan_in**rounds)))
    runs = runs.sortWithinPartitions(*KEYS).mapInArrow(_fold, runs.schema)
    for _ in range(rounds):
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        runs = runs.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(_fold, runs.schema)
    return runs.drop("run")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the id that stays of all rows with the same text.

    Returns ``id_col``, keep_id, group_size, kept, text_sha256 and row_key.
    The largest id of equal texts stays. Texts are equal when they are the same
    byte for byte; null counts as empty. A row that occurs twice counts twice
    in group_size, and both occurrences are marked kept if their id stays. A
    null id stays only where no equal text has an id. No rows give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(text, 256).alias("digest"),
            F.octet_length(text).cast("long").alias("n_bytes"),
            row_key(id_col, text_col).alias("row_key"),
        )
    )
    runs = digests.select(F.spark_partition_id().alias("run"), "digest", "n_bytes", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = merge_runs(runs).where("group_size > 1")
    # Only texts with copies are joined back; adaptive execution splits a digest that very many rows share.
    found = digests.join(groups, ["digest", "n_bytes"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "row_key",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every text: the one with the largest id."""
    copies = exact_copies(docs, id_col, text_col)
    return remove_rows(docs, copies.where(~F.col("kept")).select("row_key"), id_col, text_col)
