"""Validation of candidate translations per (language, file).

Expected pairs come from the latest attempt of each request: every language
it asked for, for its file. A pair with no candidate at all gets one issue and
no key checks. Otherwise each requested key that did not come back, and each
candidate missing a source placeholder, is an issue. Non-Latin languages that
got the English text back unchanged for a longer plain-ASCII string get a
warning. Validation reports; it never blocks the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.functions import text
from catalogflow.operators.catalog import CURRENT_ENTRIES_CTES
from catalogflow.operators.languages import LANGUAGES_CTES
from catalogflow.operators.replies import REPLY_CTES

PASS = "pass"
WARN = "warn"
FAIL = "fail"

ISSUE = "issue"
WARNING = "warning"

# Reasons of a finding.
NO_OUTPUT = "no_output"
MISSING_KEY = "missing_key"
MISSING_PLACEHOLDER = "missing_placeholder"
UNTRANSLATED = "untranslated"


def requested_keys(latest: DataFrame) -> DataFrame:
    """Distinct (lang, file_name, key) asked for by the latest attempts."""
    return (
        latest.select("file_name", F.explode(F.array_distinct("langs")).alias("lang"), "requested_keys")
        .select("lang", "file_name", F.explode(F.array_distinct("requested_keys")).alias("key"))
        .distinct()
    )


def expected_pairs(latest: DataFrame) -> DataFrame:
    """Distinct (lang, file_name) asked for by the latest attempts."""
    return latest.select(F.explode("langs").alias("lang"), "file_name").distinct()


def missing_outputs(expected: DataFrame, candidates: DataFrame) -> DataFrame:
    """Expected pairs with no candidate translation at all: lang, file_name."""
    produced = candidates.select("lang", "file_name").distinct()
    return expected.join(produced, ["lang", "file_name"], "left_anti")


def missing_keys(latest: DataFrame, candidates: DataFrame) -> DataFrame:
    """Requested keys that did not come back for a pair that has output."""
    produced = candidates.select("lang", "file_name").distinct()
    return (
        requested_keys(latest)
        .join(produced, ["lang", "file_name"], "left_semi")
        .join(candidates.select("lang", "file_name", "key"), ["lang", "file_name", "key"], "left_anti")
    )


def _with_source(candidates: DataFrame, curr_strings: DataFrame) -> DataFrame:
    src = curr_strings.select("file_name", "key", F.col("value").alias("source"))
    return candidates.join(src, ["file_name", "key"])


def missing_placeholders(candidates: DataFrame, curr_strings: DataFrame) -> DataFrame:
    """Candidates lacking a source placeholder: lang, file_name, key, missing."""
    return (
        _with_source(candidates, curr_strings)
        .withColumn("missing", text.missing_tokens("source", "value"))
        .filter(F.size("missing") > 0)
        .select("lang", "file_name", "key", "missing")
    )


def flag_untranslated(candidates: DataFrame, curr_strings: DataFrame, labels: DataFrame) -> DataFrame:
    """Non-Latin candidates equal to a longer plain-ASCII source: lang, file_name, key."""
    non_latin = labels.filter(F.col("non_latin")).select("lang")
    return (
        _with_source(candidates.join(non_latin, "lang", "left_semi"), curr_strings)
        .filter(text.looks_untranslated("source", "value"))
        .select("lang", "file_name", "key")
    )


def validation_findings(
    no_output: DataFrame,
    lost_keys: DataFrame,
    lost_tokens: DataFrame,
    untranslated: DataFrame,
    candidates: DataFrame,
    curr_strings: DataFrame,
) -> DataFrame:
    """Every issue and warning behind the status of a pair, with the texts concerned.

    Output: lang, file_name, key (null where a pair has no output at all), level
    ('issue' or 'warning'), reason, missing (lost placeholders), source (the
    key's current string) and translated (the value that came back).
    """
    keys = ["lang", "file_name", "key"]
    no_tokens = F.lit(None).cast("array<string>").alias("missing")
    keyed = (
        lost_keys.select(*keys, F.lit(ISSUE).alias("level"), F.lit(MISSING_KEY).alias("reason"), no_tokens)
        .unionByName(lost_tokens.select(*keys, F.lit(ISSUE).alias("level"), F.lit(MISSING_PLACEHOLDER).alias("reason"), "missing"))
        .unionByName(untranslated.select(*keys, F.lit(WARNING).alias("level"), F.lit(UNTRANSLATED).alias("reason"), no_tokens))
    )
    found = (
        keyed.join(curr_strings.select("file_name", "key", F.col("value").alias("source")), ["file_name", "key"], "left")
        .join(candidates.select(*keys, F.col("value").alias("translated")), keys, "left")
    )
    whole = no_output.select("lang", "file_name", F.lit(ISSUE).alias("level"), F.lit(NO_OUTPUT).alias("reason"))
    return found.unionByName(whole, allowMissingColumns=True).select(*keys, "level", "reason", "missing", "source", "translated")


def validation_status(
    expected: DataFrame,
    no_output: DataFrame,
    lost_keys: DataFrame,
    lost_tokens: DataFrame,
    untranslated: DataFrame,
) -> DataFrame:
    """lang, file_name, status, issues, warnings for every expected pair."""
    keys = ["lang", "file_name"]
    counts = (
        no_output.select(*keys, F.lit(1).alias("i"), F.lit(0).alias("w"))
        .unionByName(lost_keys.select(*keys, F.lit(1).alias("i"), F.lit(0).alias("w")))
        .unionByName(lost_tokens.select(*keys, F.lit(1).alias("i"), F.lit(0).alias("w")))
        .unionByName(untranslated.select(*keys, F.lit(0).alias("i"), F.lit(1).alias("w")))
        .groupBy(*keys)
        .agg(F.sum("i").alias("issues"), F.sum("w").alias("warnings"))
    )
    issues = F.coalesce("issues", F.lit(0)).cast("bigint")
    warnings = F.coalesce("warnings", F.lit(0)).cast("bigint")
    return expected.join(counts, keys, "left").select(
        *keys,
        F.when(issues > 0, F.lit(FAIL)).when(warnings > 0, F.lit(WARN)).otherwise(F.lit(PASS)).alias("status"),
        issues.alias("issues"),
        warnings.alias("warnings"),
    )


def validation_summary(status: DataFrame) -> DataFrame:
    """One row: total, passed ('pass' or 'warn'), failed, warnings on non-failed pairs."""
    failed = F.col("status") == FAIL
    return status.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(~failed).cast("bigint").alias("passed"),
        F.count_if(failed).cast("bigint").alias("failed"),
        F.coalesce(F.sum(F.when(~failed, F.col("warnings"))), F.lit(0)).cast("bigint").alias("warnings"),
    )


def issue_keys(latest: DataFrame, no_output: DataFrame, lost_keys: DataFrame, lost_tokens: DataFrame) -> DataFrame:
    """(file_name, key) with an issue in any language; a pair without output
    marks every key requested for it."""
    whole_pair = requested_keys(latest).join(no_output, ["lang", "file_name"], "left_semi")
    return (
        whole_pair.select("file_name", "key")
        .unionByName(lost_keys.select("file_name", "key"))
        .unionByName(lost_tokens.select("file_name", "key"))
        .distinct()
    )


# DuckDB statements of the validation, used to test the jobs above.
# ``REPLY_VALIDATION_CTES`` expects ``current_entries`` to be defined before it.
REPLY_VALIDATION_CTES = LANGUAGES_CTES + "," + REPLY_CTES + r""",
expected_pairs AS (
    SELECT DISTINCT unnest(langs) AS lang, file_name FROM latest_replies
),
no_output AS (
    SELECT e.lang, e.file_name FROM expected_pairs e
    WHERE NOT EXISTS (SELECT 1 FROM reply_candidates c WHERE c.lang = e.lang AND c.file_name = e.file_name)
),
requested AS (
    SELECT DISTINCT unnest(langs) AS lang, file_name, requested_keys FROM latest_replies
),
lost_keys AS (
    SELECT DISTINCT r.lang, r.file_name, k.key
    FROM requested r, LATERAL (SELECT unnest(r.requested_keys) AS key) k
    WHERE EXISTS (SELECT 1 FROM reply_candidates c WHERE c.lang = r.lang AND c.file_name = r.file_name)
      AND NOT EXISTS (SELECT 1 FROM reply_candidates c
                      WHERE c.lang = r.lang AND c.file_name = r.file_name AND c.key = k.key)
),
candidate_tokens AS (
    SELECT c.lang, c.file_name, c.key,
           regexp_extract_all(s.value, '\{\{[A-Za-z0-9_.]+\}\}') AS wanted,
           regexp_extract_all(c.value, '\{\{[A-Za-z0-9_.]+\}\}') AS found
    FROM reply_candidates c
    JOIN current_entries s ON s.file_name = c.file_name AND s.key = c.key AND s.kind = 'string'
),
lost_tokens AS (
    SELECT lang, file_name, key, missing FROM (
        SELECT lang, file_name, key, list_filter(wanted, lambda x: NOT list_contains(found, x)) AS missing
        FROM candidate_tokens)
    WHERE len(missing) > 0
),
untranslated AS (
    SELECT c.lang, c.file_name, c.key
    FROM reply_candidates c
    JOIN current_entries s ON s.file_name = c.file_name AND s.key = c.key AND s.kind = 'string'
    WHERE c.lang IN (SELECT lang FROM labelled WHERE non_latin)
      AND c.value = s.value
      AND regexp_full_match(s.value, '[\x20-\x7E]+')
      AND length(s.value) > 8
),
pair_status AS (
    SELECT e.lang, e.file_name,
           CAST((SELECT count(*) FROM no_output n WHERE n.lang = e.lang AND n.file_name = e.file_name)
              + (SELECT count(*) FROM lost_keys k WHERE k.lang = e.lang AND k.file_name = e.file_name)
              + (SELECT count(*) FROM lost_tokens t WHERE t.lang = e.lang AND t.file_name = e.file_name)
                AS BIGINT) AS issues,
           CAST((SELECT count(*) FROM untranslated u WHERE u.lang = e.lang AND u.file_name = e.file_name)
                AS BIGINT) AS warnings
    FROM expected_pairs e
),
issue_keys AS (
    SELECT DISTINCT file_name, key FROM (
        SELECT r.file_name, unnest(r.requested_keys) AS key FROM requested r
        WHERE EXISTS (SELECT 1 FROM no_output n WHERE n.lang = r.lang AND n.file_name = r.file_name)
        UNION ALL
        SELECT file_name, key FROM lost_keys
        UNION ALL
        SELECT file_name, key FROM lost_tokens)
)
"""

VALIDATION_CTES = CURRENT_ENTRIES_CTES + "," + REPLY_VALIDATION_CTES

MISSING_OUTPUTS_SQL = "WITH RECURSIVE " + VALIDATION_CTES + """
SELECT lang, file_name FROM no_output
"""

MISSING_KEYS_SQL = "WITH RECURSIVE " + VALIDATION_CTES + """
SELECT lang, file_name, key FROM lost_keys
"""

MISSING_PLACEHOLDERS_SQL = "WITH RECURSIVE " + VALIDATION_CTES + """
SELECT lang, file_name, key, missing FROM lost_tokens
"""

FLAG_UNTRANSLATED_SQL = "WITH RECURSIVE " + VALIDATION_CTES + """
SELECT lang, file_name, key FROM untranslated
"""

VALIDATION_STATUS_SQL = "WITH RECURSIVE " + VALIDATION_CTES + """
SELECT lang, file_name,
       CASE WHEN issues > 0 THEN 'fail' WHEN warnings > 0 THEN 'warn' ELSE 'pass' END AS status,
       issues, warnings
FROM pair_status
"""

VALIDATION_SUMMARY_SQL = "WITH RECURSIVE " + VALIDATION_CTES + """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE issues = 0) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE issues > 0) AS BIGINT) AS failed,
       CAST(coalesce(sum(warnings) FILTER (WHERE issues = 0), 0) AS BIGINT) AS warnings
FROM pair_status
"""

VALIDATION_FINDINGS_SQL = "WITH RECURSIVE " + VALIDATION_CTES + """,
findings AS (
    SELECT lang, file_name, NULL AS key, 'issue' AS level, 'no_output' AS reason, NULL AS missing FROM no_output
    UNION ALL
    SELECT lang, file_name, key, 'issue', 'missing_key', NULL FROM lost_keys
    UNION ALL
    SELECT lang, file_name, key, 'issue', 'missing_placeholder', missing FROM lost_tokens
    UNION ALL
    SELECT lang, file_name, key, 'warning', 'untranslated', NULL FROM untranslated
)
SELECT f.lang, f.file_name, f.key, f.level, f.reason, f.missing,
       (SELECT s.value FROM current_entries s
        WHERE s.file_name = f.file_name AND s.key = f.key AND s.kind = 'string') AS source,
       (SELECT c.value FROM reply_candidates c
        WHERE c.lang = f.lang AND c.file_name = f.file_name AND c.key = f.key) AS translated
FROM findings f
"""
