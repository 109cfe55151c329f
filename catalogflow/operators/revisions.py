"""Source revision log: deduplication, newest version per file, body checks.

The revision log holds whole JSON documents, one row per landed revision. A
revision can land twice, or again weeks later, and older versions can land
after newer ones, so every consumer goes through the newest version per file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow import schemas
from catalogflow.functions import jsondoc


@F.pandas_udf(schemas.BODY_CHECK)
def check_body(body: pd.Series) -> pd.DataFrame:
    """Strict parse of each body: is it one JSON object, does it repeat a
    member name, and how many leaves does it flatten to."""
    ok, repeated, leaves = [], [], []
    for text in body:
        obj, rep = jsondoc.parse_object(text)
        ok.append(obj is not None)
        repeated.append(rep)
        leaves.append(jsondoc.count_leaves(obj) if obj is not None else None)
    return pd.DataFrame({
        "ok": pd.Series(ok, dtype="bool"),
        "repeated_name": pd.Series(repeated, dtype="object"),
        "leaves": pd.Series(leaves, dtype="Int64"),
    })


def body_is_object(body: str | Column) -> Column:
    """True when the body parses as exactly one JSON object."""
    return check_body(F.col(body) if isinstance(body, str) else body)["ok"]


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The newest version per file: file_name, version, rev_id, body, committed_at.

    ``max_by`` is a declarative aggregate, so each task keeps only its newest
    row per file before the shuffle; a file with very many revision rows costs
    one row per task on the wire.
    """
    newest = F.max_by(
        F.struct("version", "rev_id", "body", "committed_at"),
        F.struct("version", "rev_id"),
    )
    return (
        revisions.groupBy("file_name")
        .agg(newest.alias("r"))
        .select("file_name", "r.version", "r.rev_id", "r.body", "r.committed_at")
    )


def ingest_revisions(revisions: DataFrame) -> DataFrame:
    """One row per rev_id with its copy count and parse status.

    Columns: rev_id, file_name, version, copies, status ('ok' or 'malformed'),
    repeated_name, leaves (null for malformed bodies), body (of malformed ones).
    """
    per_rev = revisions.groupBy("rev_id").agg(
        F.first("file_name").alias("file_name"),
        F.first("version").alias("version"),
        F.count(F.lit(1)).alias("copies"),
        F.first("body").alias("body"),
    )
    checked = per_rev.withColumn("check", check_body("body"))
    return checked.select(
        "rev_id",
        "file_name",
        "version",
        "copies",
        F.when(F.col("check.ok"), F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
        F.col("check.repeated_name").alias("repeated_name"),
        F.col("check.leaves").alias("leaves"),
        F.when(~F.col("check.ok"), F.col("body")).alias("body"),
    )


def late_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions that landed after a newer version of the same file had landed.

    For each deduplicated row, ``newer_version`` is the highest version of the
    file that landed strictly earlier; the row is late when that exceeds its
    own version. ``behind_seconds`` counts whole seconds from the first landing
    of ``newer_version`` to this row's landing.

    A version is a file's newest from its first landing until a higher one
    lands. Each row meets only the version that was the newest at its time, so
    the join makes no more rows than the log has. Landings of a file are never
    ordered in one task, only its versions are.
    """
    # Repeated rows are identical, so a distinct over the narrow columns
    # removes them with a hash aggregate; bodies are never read.
    rows = revisions.select("rev_id", "file_name", "version", "ingested_at").distinct().withColumn(
        "t", F.unix_micros("ingested_at")
    )
    by_file = Window.partitionBy("newer_file").orderBy("first_t")
    newest = (
        rows.groupBy("file_name", "version").agg(F.min("t").alias("first_t"))
        .groupBy(F.col("file_name").alias("newer_file"), "first_t").agg(F.max("version").alias("newer_version"))
        .withColumn("before", F.max("newer_version").over(by_file.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("before").isNull() | (F.col("newer_version") > F.col("before")))
        .withColumn("until", F.lead("first_t").over(by_file))
    )
    late = rows.join(
        newest,
        (F.col("file_name") == F.col("newer_file"))
        & (F.col("newer_version") > F.col("version"))
        & (F.col("first_t") < F.col("t"))
        & (F.col("until").isNull() | (F.col("t") <= F.col("until"))),
    )
    return late.select(
        "rev_id",
        "file_name",
        "version",
        "ingested_at",
        "newer_version",
        F.floor((F.col("t") - F.col("first_t")) / F.lit(1_000_000)).cast("bigint").alias("behind_seconds"),
    )


# DuckDB statement of the late landings, used to test the job above: the
# highest version of the file that first landed strictly before each row.
LATE_REVISIONS_SQL = """
WITH landed AS (
    SELECT DISTINCT rev_id, file_name, version, ingested_at FROM catalog_revisions
),
first_landing AS (
    SELECT file_name, version, min(ingested_at) AS first_at FROM landed GROUP BY file_name, version
),
newest_before AS (
    SELECT r.rev_id, r.file_name, r.version, r.ingested_at, max(f.version) AS newer_version
    FROM landed r JOIN first_landing f ON f.file_name = r.file_name AND f.first_at < r.ingested_at
    GROUP BY r.rev_id, r.file_name, r.version, r.ingested_at
)
SELECT n.rev_id, n.file_name, n.version, n.ingested_at, n.newer_version,
       CAST(floor((epoch_us(n.ingested_at) - epoch_us(f.first_at)) / 1000000) AS BIGINT) AS behind_seconds
FROM newest_before n
JOIN first_landing f ON f.file_name = n.file_name AND f.version = n.newer_version
WHERE n.newer_version > n.version
"""

# DuckDB statement of the revision check, used to test the job above: copies
# per rev_id, whether the body is one JSON object, whether an object in it
# repeats a member name, and how many leaves it flattens to (a repeated name
# counted once, with its later value).
INGEST_REVISIONS_SQL = """
WITH RECURSIVE per_rev AS (
    SELECT rev_id, any_value(file_name) AS file_name, any_value(version) AS version,
           count(*) AS copies, any_value(body) AS body
    FROM catalog_revisions GROUP BY rev_id
),
checked AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM per_rev
),
rev_nodes AS (
    SELECT c.rev_id, t.id, t.parent, t.key, t.type FROM checked c, json_tree(CASE WHEN c.ok THEN c.body ELSE '{}' END) t WHERE c.ok
),
repeated AS (
    SELECT DISTINCT rev_id FROM (
        SELECT n.rev_id FROM rev_nodes n JOIN rev_nodes p ON p.rev_id = n.rev_id AND p.id = n.parent
        WHERE p.type = 'OBJECT' GROUP BY n.rev_id, n.parent, n.key HAVING count(*) > 1)
),
rev_members AS (
    SELECT n.*, max(id) OVER (PARTITION BY rev_id, parent, key) AS last_id FROM rev_nodes n
),
rev_walk(rev_id, id, type, depth) AS (
    SELECT rev_id, id, type, 0 FROM rev_nodes WHERE parent IS NULL
    UNION ALL
    SELECT m.rev_id, m.id, m.type, w.depth + 1
    FROM rev_walk w JOIN rev_members m ON m.rev_id = w.rev_id AND m.parent = w.id
    WHERE w.type = 'OBJECT' AND m.id = m.last_id
),
rev_parents AS (SELECT DISTINCT rev_id, parent AS id FROM rev_nodes WHERE parent IS NOT NULL),
rev_leaves AS (
    SELECT w.rev_id, count(*) AS leaves FROM rev_walk w
    WHERE w.depth > 0
      AND NOT (w.type = 'OBJECT' AND EXISTS (
          SELECT 1 FROM rev_parents p WHERE p.rev_id = w.rev_id AND p.id = w.id))
    GROUP BY w.rev_id
)
SELECT c.rev_id, c.file_name, c.version, CAST(c.copies AS BIGINT) AS copies,
       CASE WHEN c.ok THEN 'ok' ELSE 'malformed' END AS status,
       CASE WHEN c.ok THEN EXISTS (SELECT 1 FROM repeated r WHERE r.rev_id = c.rev_id) END AS repeated_name,
       CASE WHEN c.ok THEN CAST(coalesce(l.leaves, 0) AS BIGINT) END AS leaves
FROM checked c LEFT JOIN rev_leaves l ON l.rev_id = c.rev_id
"""
