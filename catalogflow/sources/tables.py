"""Read the pipeline's input tables from a folder of Parquet files.

Each table is one ``{name}.parquet`` under the folder. Reads name their
columns so that Parquet column pruning applies; filters written later in a
plan are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the tables that the jobs read.
TABLE_COLUMNS = {
    "locales": ["lang", "display_name", "non_latin"],
    "protected_terms": ["term", "added_at"],
    "glossary_files": ["file_name", "file_rank"],
    "catalog_revisions": ["rev_id", "file_name", "version", "body", "committed_at", "ingested_at"],
    "snapshot_entries": ["file_name", "key", "path", "ord", "kind", "value", "version", "saved_at"],
    "target_entries": ["lang", "file_name", "key", "path", "ord", "kind", "value", "updated_at"],
    "reply_log": [
        "request_id", "file_name", "batch_no", "requested_keys", "langs", "reply_text",
        "input_tokens", "output_tokens", "error", "sent_at", "received_at",
    ],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_revisions")


def snapshot_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot as entries: one row per (file_name, key), as the table holds."""
    return read_table(spark, folder, "snapshot_entries").drop("saved_at")


def target_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Flat target catalogs with repeated rows once.

    Repeated rows are identical, so a hash ``distinct`` on the entry columns
    removes them without sorting the table.
    """
    return read_table(spark, folder, "target_entries").drop("updated_at").distinct()


def once_per_entry(rows: DataFrame) -> DataFrame:
    """Repeated rows once, placed by ``file_name`` and ``key`` for a join on these.

    Equal rows share both columns, so rows travel once for the removal and the join,
    and no task gathers its part of the table before they do.
    """
    return rows.repartition("file_name", "key").distinct()


def target_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct languages of the target catalogs, reading only the ``lang`` column."""
    return read_table(spark, folder, "target_entries").select("lang").distinct()


def reply_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reply_log")


def locales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "locales")


def protected_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "protected_terms")


def glossary_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "glossary_files").select(
        "file_name", F.col("file_rank").cast("int").alias("file_rank")
    )
