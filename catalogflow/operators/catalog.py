"""Flatten catalog documents into entries and nest entries back into documents.

A catalog is one nested JSON object. Flattening yields one row per leaf in
depth-first document order; ``ord`` numbers leaves from 0 within a document.
Spark's variant functions sort member names and its ``from_json`` into a map
conflates ``255`` with ``"255"``, so both directions run the strict helpers of
``functions.jsondoc`` inside Arrow-batched Python tasks, one document at a
time. Work therefore scales with the number of documents, and each task holds
at most one document in memory, or one top-level member when nesting.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from catalogflow import schemas
from catalogflow.functions import jsondoc
from catalogflow.operators.revisions import latest_revisions

# Leaves, and characters of their values, handed on at once while flattening.
PART_LEAVES = 20_000
PART_CHARACTERS = 4 << 20


def _flatten_batches(batches: Iterator[pa.RecordBatch], carry: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Leaves of one document after the other, in parts of bounded size.

    Only one document of a batch is held as Python text at a time.
    """
    for batch in batches:
        rows: list[int] = []
        leaves: list[tuple] = []
        characters = 0

        def part() -> pa.RecordBatch:
            own = [batch.column(c).take(pa.array(rows, pa.int64())).cast(schema.field(c).type) for c in carry]
            found = [pa.array(column, field.type) for column, field in zip(zip(*leaves), list(schema)[len(carry):])]
            return pa.RecordBatch.from_arrays([*own, *found], schema=schema)

        for i, body in enumerate(batch.column("body")):
            obj, _ = jsondoc.parse_object(body.as_py())
            if obj is None:
                continue
            for n, (path, kind, value) in enumerate(jsondoc.iter_leaves(obj)):
                rows.append(i)
                leaves.append((jsondoc.join_key(path), path, n, kind, value))
                characters += len(value)
                if len(leaves) >= PART_LEAVES or characters >= PART_CHARACTERS:
                    yield part()
                    rows.clear()
                    leaves.clear()
                    characters = 0
        if leaves:
            yield part()


def flatten_documents(documents: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per leaf of each ``body`` that is a JSON object.

    ``documents`` needs a ``body`` column; the ``carry`` columns (default
    ``file_name`` and ``version``) are copied to every leaf row. Bodies that
    are not one JSON object yield no rows.
    Output: carry columns, key, path, ord, kind, value.
    """
    carry = list(carry if carry is not None else ["file_name", "version"])
    src = documents.select(*carry, "body")
    fields = [src.schema[c] for c in carry] + [
        T.StructField("key", T.StringType()),
        T.StructField("path", schemas.PATH),
        T.StructField("ord", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
    schema = to_arrow_schema(T.StructType(fields))
    return src.mapInArrow(lambda it: _flatten_batches(it, carry, schema), T.StructType(fields))


def flatten_current(revisions: DataFrame) -> DataFrame:
    """Leaves of each file's newest revision.

    A file whose newest body is not a JSON object is left out; older versions
    are not used in its place.
    Output: file_name, key, path, ord, kind, value, version.
    """
    latest = latest_revisions(revisions)
    return flatten_documents(latest).select("file_name", "key", "path", "ord", "kind", "value", "version")


def string_leaves(entries: DataFrame) -> DataFrame:
    """Only the string leaves: the values that are diffed, screened and translated."""
    return entries.filter(F.col("kind") == jsondoc.KIND_STRING)


MEMBER = "lang string, file_name string, top string, first_ord long, text string"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each top-level member from its sorted rows, which may go on in the next batch."""
    names = ["lang", "file_name", "top", "first_ord", "text"]
    key, rows, first = None, [], 0

    def member() -> tuple:
        return *key, first, jsondoc.render_member(key[2], jsondoc.nest_leaves(rows))

    for batch in batches:
        done = []
        for lang, file_name, top, path, ord_, kind, value in zip(*(c.to_pylist() for c in batch.columns)):
            if (lang, file_name, top) != key:
                if key is not None:
                    done.append(member())
                key, rows, first = (lang, file_name, top), [], ord_
            rows.append((path, kind, value))
        yield pa.RecordBatch.from_pylist([dict(zip(names, m)) for m in done], _MEMBER_SCHEMA)
    if key is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, member()))], _MEMBER_SCHEMA)


_MEMBER_SCHEMA = pa.schema([("lang", pa.string()), ("file_name", pa.string()), ("top", pa.string()), ("first_ord", pa.int64()), ("text", pa.string())])


def nest_entries(entries: DataFrame) -> DataFrame:
    """One JSON document per (lang, file_name) from flat entries.

    Members follow the smallest ``ord`` beneath them; when one path is a
    prefix of another, the row of higher ``ord`` wins that position. The text
    uses two-space indentation, keeps non-ASCII characters and ends with a
    newline.

    The text of each top-level member is made on its own, so the rows of a large
    catalog are spread over many tasks, and only finished texts meet.
    """
    rows = entries.select("lang", "file_name", F.get("path", F.lit(0)).alias("top"), "path", "ord", "kind", "value").where("top is not null")
    by = ["lang", "file_name", "top"]
    members = rows.repartition(*by).sortWithinPartitions(*by, "ord").mapInArrow(_members, MEMBER)
    ordered = F.sort_array(F.collect_list(F.struct("first_ord", "top", "text")))
    return members.groupBy("lang", "file_name").agg(ordered.alias("members")).select(
        "lang", "file_name",
        F.concat(F.lit("{\n"), F.array_join(F.col("members.text"), ",\n"), F.lit("\n}\n")).alias("json"),
    )


# DuckDB statement of the current source entries, used to test the flatten
# job: the newest revision per file when its body is a JSON object, one row
# per leaf in document order, a repeated member name keeping its later value
# at its earlier place. The common table expressions end with
# ``current_entries`` and are shared by the other statements of the package.
CURRENT_ENTRIES_CTES = r"""
newest AS (
    SELECT file_name, max(version) AS version,
           arg_max(body, struct_pack(v := version, r := rev_id)) AS body
    FROM catalog_revisions GROUP BY file_name
),
valid_documents AS (
    SELECT file_name, version, body, true AS valid FROM newest
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
nodes AS (
    SELECT d.file_name, d.version, t.id, t.parent, t.key, t.type, t.value
    FROM valid_documents d, json_tree(CASE WHEN d.valid THEN d.body ELSE '{}' END) t
    WHERE d.valid
),
members AS (
    SELECT n.*,
           min(id) OVER (PARTITION BY file_name, parent, key) AS first_id,
           max(id) OVER (PARTITION BY file_name, parent, key) AS last_id
    FROM nodes n
),
walk(file_name, version, id, type, value, path, position) AS (
    SELECT file_name, version, id, type, value, []::VARCHAR[], []::UBIGINT[]
    FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT m.file_name, m.version, m.id, m.type, m.value,
           list_append(w.path, m.key), list_append(w.position, m.first_id)
    FROM walk w JOIN members m ON m.file_name = w.file_name AND m.parent = w.id
    WHERE w.type = 'OBJECT' AND m.id = m.last_id
),
parents AS (
    SELECT DISTINCT file_name, parent AS id FROM nodes WHERE parent IS NOT NULL
),
current_entries AS (
    SELECT w.file_name,
           array_to_string(list_transform(w.path, lambda x: replace(replace(x, '\', '\\'), '.', '\.')), '.') AS key,
           w.path,
           CAST(row_number() OVER (PARTITION BY w.file_name ORDER BY w.position) - 1 AS BIGINT) AS ord,
           CASE w.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'empty_object' ELSE 'number' END AS kind,
           CASE WHEN w.type = 'VARCHAR' THEN w.value ->> '$' ELSE CAST(w.value AS VARCHAR) END AS value,
           w.version
    FROM walk w
    WHERE len(w.path) > 0
      AND NOT (w.type = 'OBJECT' AND EXISTS (
          SELECT 1 FROM parents p WHERE p.file_name = w.file_name AND p.id = w.id))
)
"""

FLATTEN_CURRENT_SQL = f"""WITH RECURSIVE {CURRENT_ENTRIES_CTES}
SELECT file_name, key, path, ord, kind, value, version FROM current_entries
"""

CURRENT_STRINGS_SQL = f"""WITH RECURSIVE {CURRENT_ENTRIES_CTES}
SELECT file_name, key, ord, value FROM current_entries WHERE kind = 'string'
"""

# Well-formed placeholder tokens of each current source string, in order.
EXTRACT_PLACEHOLDERS_SQL = f"""WITH RECURSIVE {CURRENT_ENTRIES_CTES},
tokens AS (
    SELECT file_name, key, regexp_extract_all(value, '\\{{\\{{[A-Za-z0-9_.]+\\}}\\}}') AS found
    FROM current_entries WHERE kind = 'string'
)
SELECT file_name, key, CAST(unnest(range(len(found))) AS BIGINT) AS pos, unnest(found) AS token
FROM tokens
"""
