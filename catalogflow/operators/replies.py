"""Backend replies: latest attempt per request, JSON extraction, candidates.

A reply is free text expected to hold one JSON object shaped
``{lang: {key: text}}``. The object is taken from the first ``{`` through the
last ``}`` and must parse strictly; anything else fails that request only.
Only requested languages and keys whose values are JSON strings become
candidate translations.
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

REASON_ERROR = "error"
REASON_NO_JSON = "no_json"
# Replies whose values a task holds at once; each can have thousands.
PART_REPLIES = 50


def _reply_values(text, langs, keys) -> dict:
    obj, _ = jsondoc.parse_object(jsondoc.reply_candidate(text))
    if obj is None:
        return {"ok": False, "members": None, "values": None}
    values = []
    wanted = list(dict.fromkeys(keys)) if keys is not None else []
    for lang in dict.fromkeys(langs if langs is not None else []):
        block = obj.get(lang)
        if not isinstance(block, dict):
            continue
        for key in wanted:
            value = block.get(key)
            if isinstance(value, str):
                values.append({"lang": lang, "key": key, "value": value})
    return {"ok": True, "members": len(obj), "values": values}


def _parse_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each reply with its ``parsed`` struct, ``PART_REPLIES`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_REPLIES):
            part = batch.slice(start, PART_REPLIES)
            asked = zip(*(part.column(c).to_pylist() for c in ("reply_text", "langs", "requested_keys")))
            parsed = pa.array([_reply_values(*reply) for reply in asked], schema.field("parsed").type)
            own = [column.cast(field.type) for column, field in zip(part.columns, schema)]
            yield pa.RecordBatch.from_arrays([*own, parsed], schema=schema)


def latest_attempts(reply_log: DataFrame) -> DataFrame:
    """The latest attempt per request_id, with its attempt count.

    ``max_by`` aggregates partially on each task, so retries of one request
    never gather in one place before the shuffle.
    """
    cols = [c for c in reply_log.columns if c != "request_id"]
    return (
        reply_log.groupBy("request_id")
        .agg(
            F.max_by(F.struct(*cols), "received_at").alias("r"),
            F.count_distinct("received_at").alias("attempts"),
        )
        .select("request_id", "r.*", "attempts")
    )


def parsed_replies(latest: DataFrame) -> DataFrame:
    """Latest attempts with a ``parsed`` struct (ok, members, requested string values)."""
    fields = T.StructType([*latest.schema.fields, T.StructField("parsed", schemas.REPLY_VALUES)])
    schema = to_arrow_schema(fields)
    return latest.mapInArrow(lambda batches: _parse_batches(batches, schema), fields)


def extract_reply_json(parsed: DataFrame) -> DataFrame:
    """request_id, file_name, ok, members (null unless ok)."""
    return parsed.select(
        "request_id",
        "file_name",
        F.col("parsed.ok").alias("ok"),
        F.when(F.col("parsed.ok"), F.col("parsed.members")).cast("bigint").alias("members"),
    )


def explode_replies(parsed: DataFrame) -> DataFrame:
    """Candidate translations: lang, file_name, key, value, request_id.

    When two requests return the same (lang, file_name, key), the one
    received later wins.
    """
    rows = parsed.filter(F.col("parsed.ok")).select(
        "request_id", "file_name", "received_at", F.explode("parsed.values").alias("v")
    )
    return (
        rows.groupBy(F.col("v.lang").alias("lang"), "file_name", F.col("v.key").alias("key"))
        .agg(F.max_by(F.struct(F.col("v.value").alias("value"), "request_id"),
                      F.struct("received_at", "request_id")).alias("w"))
        .select("lang", "file_name", "key", "w.value", "w.request_id")
    )


def failed_requests(parsed: DataFrame) -> DataFrame:
    """Requests whose latest attempt gave no usable reply.

    Output: request_id, file_name, batch_no, reason ('error' or 'no_json'),
    attempts, keys.
    """
    reason = (
        F.when(F.col("error").isNotNull(), F.lit(REASON_ERROR))
        .when(~F.col("parsed.ok"), F.lit(REASON_NO_JSON))
    )
    return (
        parsed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "request_id", "file_name", "batch_no", "reason",
            F.col("attempts").cast("bigint").alias("attempts"),
            F.col("requested_keys").alias("keys"),
        )
    )


def token_usage(reply_log: DataFrame) -> DataFrame:
    """Token use per (file_name, batch_no), per file and overall.

    Every attempt counts, retries included; exact repeats count once.
    Output: file_name, batch_no, calls, input_tokens, output_tokens, unreported.
    """
    # Repeated rows are identical, so a distinct over the columns counted
    # here removes them with a hash aggregate; reply texts are never read.
    attempts = reply_log.select(
        "request_id", "received_at", "file_name", "batch_no", "input_tokens", "output_tokens"
    ).distinct()
    return attempts.rollup("file_name", "batch_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.count_if(F.col("input_tokens").isNull() | F.col("output_tokens").isNull())
        .cast("bigint").alias("unreported"),
    )


# DuckDB statement of the token report, used to test the job above.
TOKEN_USAGE_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM reply_log)
SELECT file_name, batch_no,
       CAST(count(*) AS BIGINT) AS calls,
       CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS output_tokens,
       CAST(count(*) FILTER (WHERE input_tokens IS NULL OR output_tokens IS NULL) AS BIGINT) AS unreported
FROM attempts
GROUP BY GROUPING SETS ((file_name, batch_no), (file_name), ())
"""

# DuckDB statements of reply parsing, used to test the jobs above. The common
# table expressions define ``latest_replies`` (one row per request),
# ``parsed_replies`` (its candidate text and whether it is one JSON object),
# ``reply_members`` (top-level names) and ``reply_candidates`` (one row per
# (lang, file_name, key), the later request winning). A repeated member name
# keeps its later value, so members are read from the JSON tree, last
# occurrence first.
REPLY_CTES = r"""
latest_replies AS (
    SELECT * FROM (SELECT DISTINCT * FROM reply_log)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC) = 1
),
parsed_replies AS (
    SELECT r.*, c.candidate,
           coalesce(CASE WHEN json_valid(c.candidate) THEN json_type(c.candidate) = 'OBJECT' END, false) AS ok
    FROM latest_replies r,
         LATERAL (SELECT nullif(regexp_extract(r.reply_text, '(?s)\{.*\}'), '') AS candidate) c
),
reply_nodes AS (
    SELECT p.request_id, t.id, t.parent, t.key, t.type, t.value
    FROM parsed_replies p, json_tree(CASE WHEN p.ok THEN p.candidate ELSE '{}' END) t
    WHERE p.ok
),
reply_members AS (
    SELECT request_id, key, max(id) AS id FROM reply_nodes WHERE parent = 0 GROUP BY request_id, key
),
language_blocks AS (
    SELECT m.request_id, m.key AS lang, m.id FROM reply_members m
    JOIN reply_nodes n ON n.request_id = m.request_id AND n.id = m.id
    WHERE n.type = 'OBJECT'
),
block_values AS (
    SELECT b.request_id, b.lang, n.key, arg_max(n, n.id) AS last
    FROM language_blocks b JOIN reply_nodes n ON n.request_id = b.request_id AND n.parent = b.id
    GROUP BY b.request_id, b.lang, n.key
),
reply_candidates AS (
    SELECT v.lang, p.file_name, v.key, v.last.value ->> '$' AS value, p.request_id
    FROM block_values v JOIN parsed_replies p ON p.request_id = v.request_id
    WHERE v.last.type = 'VARCHAR'
      AND list_contains(p.langs, v.lang) AND list_contains(p.requested_keys, v.key)
    QUALIFY row_number() OVER (PARTITION BY v.lang, p.file_name, v.key ORDER BY p.received_at DESC) = 1
)
"""

EXTRACT_REPLY_JSON_SQL = "WITH " + REPLY_CTES + """
SELECT p.request_id, p.file_name, p.ok,
       CASE WHEN p.ok THEN CAST((SELECT count(*) FROM reply_members m WHERE m.request_id = p.request_id) AS BIGINT)
       END AS members
FROM parsed_replies p
"""

EXPLODE_REPLIES_SQL = "WITH " + REPLY_CTES + """
SELECT lang, file_name, key, value, request_id FROM reply_candidates
"""

FAILED_REQUESTS_SQL = "WITH " + REPLY_CTES + """
SELECT p.request_id, p.file_name, p.batch_no,
       CASE WHEN p.error IS NOT NULL THEN 'error' ELSE 'no_json' END AS reason,
       CAST((SELECT count(DISTINCT a.received_at) FROM reply_log a WHERE a.request_id = p.request_id) AS BIGINT)
           AS attempts,
       p.requested_keys AS keys
FROM parsed_replies p
WHERE p.error IS NOT NULL OR NOT p.ok
"""
