"""Change detection between the current source entries and the snapshot.

Current and previous entries meet in one full outer join on
``(file_name, key)``; added, modified and deleted keys are filters on it.
Both sides are unique by ``(file_name, key)``, so the join is one-to-one and
hash-partitions on both columns, which spreads a large file over many tasks.

Rules (exact, binary comparison throughout):

* a file with no snapshot rows is new and all its strings are ``added``;
* in files on both sides, a current string whose key was no previous leaf
  (an ``empty_object`` row does not count) is ``added``;
* a current string whose previous leaf differs in kind or value is
  ``modified``;
* in files on both sides, a previous string whose key is no current leaf
  (again ignoring ``empty_object``) is ``deleted``; a string that became a
  number, boolean, null or array is not deleted;
* files that left the source delete nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.jsondoc import KIND_EMPTY_OBJECT, KIND_STRING
from catalogflow.operators.catalog import CURRENT_ENTRIES_CTES, string_leaves

ADDED = "added"
MODIFIED = "modified"
DELETED = "deleted"


# A JSON object without members: braces and JSON white space only.
EMPTY_OBJECT_TEXT = r"\A[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*\z"


def current_files(revisions: DataFrame, curr: DataFrame) -> DataFrame:
    """Files whose newest revision is a valid JSON object: file_name.

    An object with a member always flattens to at least one leaf, so these
    are the files of the current entries ``curr`` plus the files whose newest
    body is an empty object. The empty-object test is a pattern evaluated
    before the newest-version aggregate, so bodies are neither shuffled nor
    parsed a second time.
    """
    newest_is_empty = revisions.groupBy("file_name").agg(
        F.max_by(F.col("body").rlike(EMPTY_OBJECT_TEXT), F.struct("version", "rev_id")).alias("is_empty")
    )
    empty = newest_is_empty.filter(F.col("is_empty")).select("file_name")
    return curr.select("file_name").unionByName(empty).distinct()


def _files(entries: DataFrame) -> DataFrame:
    return entries.select("file_name").distinct()


def compare_entries(curr: DataFrame, prev: DataFrame) -> DataFrame:
    """Classify every key of both sides.

    Output: file_name, key, path, ord, kind, value (current side), old_path,
    old_kind, old_value (snapshot side), file_in_prev, file_in_curr and
    ``change`` (added, modified, deleted or null for no change). New files are
    included, their strings marked ``added``.
    """
    c = curr.select("file_name", "key", "path", "ord", "kind", "value")
    p = prev.select(
        "file_name", "key",
        F.col("path").alias("old_path"),
        F.col("kind").alias("old_kind"),
        F.col("value").alias("old_value"),
    )
    prev_files = _files(prev).withColumn("file_in_prev", F.lit(True))
    curr_files = _files(curr).withColumn("file_in_curr", F.lit(True))
    joined = (
        c.join(p, ["file_name", "key"], "full_outer")
        .join(prev_files, "file_name", "left")
        .join(curr_files, "file_name", "left")
        .withColumn("file_in_prev", F.coalesce("file_in_prev", F.lit(False)))
        .withColumn("file_in_curr", F.coalesce("file_in_curr", F.lit(False)))
    )
    curr_string = F.col("kind") == KIND_STRING
    prev_leaf = F.col("old_kind").isNotNull() & (F.col("old_kind") != KIND_EMPTY_OBJECT)
    curr_leaf = F.col("kind").isNotNull() & (F.col("kind") != KIND_EMPTY_OBJECT)
    change = (
        F.when(curr_string & ~F.col("file_in_prev"), F.lit(ADDED))
        .when(curr_string & ~prev_leaf, F.lit(ADDED))
        .when(
            curr_string
            & ((F.col("old_kind") != F.col("kind")) | (F.col("old_value") != F.col("value"))),
            F.lit(MODIFIED),
        )
        .when(
            (F.col("old_kind") == KIND_STRING) & F.col("file_in_curr") & ~curr_leaf,
            F.lit(DELETED),
        )
    )
    return joined.withColumn("change", change)


def new_files(files_now: DataFrame, curr: DataFrame, prev: DataFrame) -> DataFrame:
    """Current files the snapshot never saw, with their count of string leaves.

    ``files_now`` lists the files whose newest body is valid (``current_files``),
    so a new file holding ``{}`` is reported with 0 strings.
    """
    strings = string_leaves(curr).groupBy("file_name").agg(F.count(F.lit(1)).alias("strings"))
    return (
        files_now.select("file_name")
        .join(_files(prev), "file_name", "left_anti")
        .join(strings, "file_name", "left")
        .select("file_name", F.coalesce("strings", F.lit(0)).cast("bigint").alias("strings"))
    )


def added_keys(changes: DataFrame) -> DataFrame:
    """Added strings in files on both sides: file_name, key, ord, value."""
    return changes.filter(F.col("file_in_prev") & (F.col("change") == ADDED)).select(
        "file_name", "key", "ord", "value"
    )


def modified_keys(changes: DataFrame) -> DataFrame:
    """Strings whose previous leaf differs: file_name, key, ord, old_kind, old_value, value."""
    return changes.filter(F.col("change") == MODIFIED).select(
        "file_name", "key", "ord", "old_kind", "old_value", "value"
    )


def deleted_keys(changes: DataFrame) -> DataFrame:
    """Previous strings gone from files on both sides: file_name, key, path, old_value."""
    return changes.filter(F.col("change") == DELETED).select(
        "file_name", "key", F.col("old_path").alias("path"), "old_value"
    )


def work_set(changes: DataFrame) -> DataFrame:
    """Strings to translate: new-file strings and added keys ('added'), modified keys.

    Output: file_name, key, change, ord, value, path.
    """
    return changes.filter(F.col("change").isin(ADDED, MODIFIED)).select(
        "file_name", "key", "change", "ord", "value", "path"
    )


def change_summary(changes: DataFrame, new: DataFrame) -> DataFrame:
    """Per changed file: is_new, added, modified, deleted. No rows means no change."""
    counts = (
        changes.filter(F.col("change").isNotNull())
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("change") == ADDED).alias("added"),
            F.count_if(F.col("change") == MODIFIED).alias("modified"),
            F.count_if(F.col("change") == DELETED).alias("deleted"),
        )
    )
    flagged = new.select("file_name", F.lit(True).alias("is_new"))
    return counts.join(flagged, "file_name", "full_outer").select(
        "file_name",
        F.coalesce("is_new", F.lit(False)).alias("is_new"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("modified", F.lit(0)).cast("bigint").alias("modified"),
        F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
    )


# DuckDB statements of change detection, used to test the jobs above. The
# common table expressions extend ``CURRENT_ENTRIES_CTES`` and end with
# ``work_set``.
CHANGES_CTES = CURRENT_ENTRIES_CTES + r""",
current_strings AS (
    SELECT file_name, key, ord, value FROM current_entries WHERE kind = 'string'
),
snapshot_files AS (SELECT DISTINCT file_name FROM snapshot_entries),
current_files AS (SELECT DISTINCT file_name FROM current_entries),
new_files AS (
    SELECT d.file_name,
           (SELECT count(*) FROM current_strings s WHERE s.file_name = d.file_name) AS strings
    FROM valid_documents d
    WHERE NOT EXISTS (SELECT 1 FROM snapshot_files f WHERE f.file_name = d.file_name)
),
added_keys AS (
    SELECT s.file_name, s.key, s.ord, s.value FROM current_strings s
    WHERE EXISTS (SELECT 1 FROM snapshot_files f WHERE f.file_name = s.file_name)
      AND NOT EXISTS (SELECT 1 FROM snapshot_entries p
                      WHERE p.file_name = s.file_name AND p.key = s.key AND p.kind <> 'empty_object')
),
modified_keys AS (
    SELECT s.file_name, s.key, s.ord, p.kind AS old_kind, p.value AS old_value, s.value
    FROM current_strings s JOIN snapshot_entries p ON p.file_name = s.file_name AND p.key = s.key
    WHERE p.kind <> 'empty_object' AND (p.kind <> 'string' OR p.value <> s.value)
),
deleted_keys AS (
    SELECT p.file_name, p.key, p.path, p.value AS old_value FROM snapshot_entries p
    WHERE p.kind = 'string'
      AND EXISTS (SELECT 1 FROM current_files f WHERE f.file_name = p.file_name)
      AND NOT EXISTS (SELECT 1 FROM current_entries c
                      WHERE c.file_name = p.file_name AND c.key = p.key AND c.kind <> 'empty_object')
),
work_set AS (
    SELECT s.file_name, s.key, 'added' AS change, s.ord, s.value
    FROM current_strings s JOIN new_files n ON n.file_name = s.file_name
    UNION ALL
    SELECT file_name, key, 'added', ord, value FROM added_keys
    UNION ALL
    SELECT file_name, key, 'modified', ord, value FROM modified_keys
)
"""

NEW_FILES_SQL = f"""WITH RECURSIVE {CHANGES_CTES}
SELECT file_name, CAST(strings AS BIGINT) AS strings FROM new_files
"""

ADDED_KEYS_SQL = f"""WITH RECURSIVE {CHANGES_CTES}
SELECT file_name, key, ord, value FROM added_keys
"""

MODIFIED_KEYS_SQL = f"""WITH RECURSIVE {CHANGES_CTES}
SELECT file_name, key, ord, old_kind, old_value, value FROM modified_keys
"""

DELETED_KEYS_SQL = f"""WITH RECURSIVE {CHANGES_CTES}
SELECT file_name, key, path, old_value FROM deleted_keys
"""

WORK_SET_SQL = f"""WITH RECURSIVE {CHANGES_CTES}
SELECT file_name, key, change, ord, value FROM work_set
"""

CHANGE_SUMMARY_SQL = f"""WITH RECURSIVE {CHANGES_CTES},
changed AS (
    SELECT file_name FROM new_files
    UNION SELECT file_name FROM work_set
    UNION SELECT file_name FROM deleted_keys
)
SELECT c.file_name,
       EXISTS (SELECT 1 FROM new_files n WHERE n.file_name = c.file_name) AS is_new,
       CAST((SELECT count(*) FROM work_set w WHERE w.file_name = c.file_name AND w.change = 'added') AS BIGINT) AS added,
       CAST((SELECT count(*) FROM work_set w WHERE w.file_name = c.file_name AND w.change = 'modified') AS BIGINT)
           AS modified,
       CAST((SELECT count(*) FROM deleted_keys d WHERE d.file_name = c.file_name) AS BIGINT) AS deleted
FROM changed c
"""
