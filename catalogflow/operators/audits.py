"""Audits of whole target catalogs against the current source.

These read every language's catalog, not only a run's replies: coverage,
orphan keys, stale translations, lost placeholders and product names,
untranslated text, blank translations, and source keys that case-insensitive or trimming stores would
merge. Target rows are joined to the source on ``(file_name, key)``, which
spreads a large file over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.functions import text
from catalogflow.functions.jsondoc import KIND_STRING
from catalogflow.operators.catalog import CURRENT_ENTRIES_CTES
from catalogflow.operators.languages import LANGUAGES_CTES
from catalogflow.operators.quality import SCREENED_WORK_CTES, blank_sql

# White space (the Unicode White_Space property) at either end of a name.
EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def translatable(curr_strings: DataFrame) -> DataFrame:
    """Current source strings with text: file_name, key, path, ord, value."""
    return curr_strings.filter(~text.is_blank("value")).select("file_name", "key", "path", "ord", "value")


def _target_strings(targets: DataFrame) -> DataFrame:
    return targets.filter(F.col("kind") == KIND_STRING).select(
        "lang", "file_name", "key", F.col("value").alias("translated")
    )


def target_coverage(curr_strings: DataFrame, targets: DataFrame, languages: DataFrame) -> DataFrame:
    """Per (lang, file_name): strings, translated, missing, share.

    Every language (catalogs or not) times every file with a translatable
    string: counts per file are aggregated first, and this grid is the result.
    """
    src = translatable(curr_strings)
    per_file = src.groupBy("file_name").agg(F.count(F.lit(1)).alias("strings"))
    done = (
        _target_strings(targets)
        .filter(~text.is_blank("translated"))
        .join(src.select("file_name", "key"), ["file_name", "key"], "left_semi")
        .select("lang", "file_name", "key")
        .distinct()
        .groupBy("lang", "file_name")
        .agg(F.count(F.lit(1)).alias("translated"))
    )
    grid = per_file.crossJoin(languages.select("lang").distinct())
    return grid.join(done, ["lang", "file_name"], "left").select(
        "lang",
        "file_name",
        F.col("strings").cast("bigint").alias("strings"),
        F.coalesce("translated", F.lit(0)).cast("bigint").alias("translated"),
        (F.col("strings") - F.coalesce("translated", F.lit(0))).cast("bigint").alias("missing"),
        (F.coalesce("translated", F.lit(0)) / F.col("strings")).cast("double").alias("share"),
    )


def orphan_target_keys(curr: DataFrame, targets: DataFrame) -> DataFrame:
    """Target keys of current source files that the source lacks: lang, file_name, key, kind."""
    files = curr.select("file_name").distinct()
    return (
        targets.join(files, "file_name", "left_semi")
        .join(curr.select("file_name", "key"), ["file_name", "key"], "left_anti")
        .select("lang", "file_name", "key", "kind")
        .distinct()
    )


def stale_translations(modified: DataFrame, targets: DataFrame) -> DataFrame:
    """Translations whose source text changed since the snapshot."""
    return _target_strings(targets).join(
        modified.select("file_name", "key", F.col("old_value").alias("old_source"),
                        F.col("value").alias("new_source")),
        ["file_name", "key"],
    ).select("lang", "file_name", "key", "old_source", "new_source", "translated").distinct()


def _with_source(curr_strings: DataFrame, targets: DataFrame) -> DataFrame:
    src = curr_strings.select("file_name", "key", F.col("value").alias("source"))
    return _target_strings(targets).join(src, ["file_name", "key"])


def placeholder_audit(curr_strings: DataFrame, targets: DataFrame) -> DataFrame:
    """Translations lacking a source placeholder: lang, file_name, key, missing."""
    return (
        _with_source(curr_strings, targets)
        .withColumn("missing", text.missing_tokens("source", "translated"))
        .filter(F.size("missing") > 0)
        .select("lang", "file_name", "key", "missing")
        .distinct()
    )


def untranslated_audit(curr_strings: DataFrame, targets: DataFrame, labels: DataFrame) -> DataFrame:
    """Non-Latin translations equal to a longer plain-ASCII source: lang, file_name, key."""
    non_latin = labels.filter(F.col("non_latin")).select("lang")
    return (
        _with_source(curr_strings, targets.join(non_latin, "lang", "left_semi"))
        .filter(text.looks_untranslated("source", "translated"))
        .select("lang", "file_name", "key")
        .distinct()
    )


def blank_translations(curr_strings: DataFrame, targets: DataFrame) -> DataFrame:
    """Blank translations of source strings with text: lang, file_name, key, source."""
    return (
        _with_source(curr_strings, targets)
        .filter(text.is_blank("translated") & ~text.is_blank("source"))
        .select("lang", "file_name", "key", "source")
        .distinct()
    )


def protected_terms_audit(curr_strings: DataFrame, targets: DataFrame, terms: DataFrame) -> DataFrame:
    """Translations that lost a product name: lang, file_name, key, lost (ascending).

    A term occurs in a source text where no ASCII letter or digit touches it.
    Its first run of letters and digits is then a whole word of that text, so
    terms are found by joining words, whatever their number; terms without any
    such run meet every text. In a translation, the same characters anywhere
    will do.
    """
    word = "[A-Za-z0-9]+"
    quoted = F.replace("term", F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    patterns = terms.filter(F.col("term") != "").select(
        "term",
        F.regexp_extract("term", word, 0).alias("word"),
        F.concat(F.lit("(?<![A-Za-z0-9])\\Q"), quoted, F.lit("\\E(?![A-Za-z0-9])")).alias("pattern"),
    ).distinct()
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all("value", F.lit(word), F.lit(0))))
    occurring = (
        curr_strings.select("file_name", "key", "value", F.explode(words).alias("word"))
        .join(patterns, "word")
        .filter(F.contains("value", "term") & F.rlike("value", F.col("pattern")))
        .groupBy("file_name", "key")
        .agg(F.sort_array(F.collect_set("term")).alias("terms"))
    )
    return (
        _target_strings(targets)
        .join(occurring, ["file_name", "key"])
        .withColumn("lost", F.filter("terms", lambda term: ~F.contains("translated", term)))
        .filter(F.size("lost") > 0)
        .select("lang", "file_name", "key", "lost")
        .distinct()
    )


def missing_translations(curr_strings: DataFrame, targets: DataFrame, lang: str) -> DataFrame:
    """Translatable source strings with no non-blank translation in ``lang``."""
    have = (
        _target_strings(targets.filter(F.col("lang") == lang))
        .filter(~text.is_blank("translated"))
        .select("file_name", "key")
    )
    return translatable(curr_strings).join(have, ["file_name", "key"], "left_anti")


def source_key_collisions(curr: DataFrame) -> DataFrame:
    """Keys of one file equal after lower-casing and trimming each member name.

    Output: file_name, folded, keys (ascending), n.
    """
    folded = F.array_join(
        F.transform("path", lambda s: text.escape_segment(F.lower(F.regexp_replace(s, EDGE_SPACE, "")))),
        ".",
    )
    return (
        curr.select("file_name", "key", folded.alias("folded"))
        .groupBy("file_name", "folded")
        .agg(F.sort_array(F.collect_set("key")).alias("keys"), F.count_distinct("key").alias("n"))
        .filter(F.col("n") >= 2)
        .select("file_name", "folded", "keys", F.col("n").cast("bigint").alias("n"))
    )


# DuckDB statements of the audits, used to test the jobs above.
AUDIT_CTES = SCREENED_WORK_CTES + "," + LANGUAGES_CTES + """,
source_pairs AS (
    SELECT DISTINCT t.lang, t.file_name, t.key, t.value AS translated, s.value AS source
    FROM target_entries t JOIN current_strings s ON s.file_name = t.file_name AND s.key = t.key
    WHERE t.kind = 'string'
)
"""

TARGET_COVERAGE_SQL = "WITH RECURSIVE " + AUDIT_CTES + """,
translatable AS (
    SELECT file_name, key FROM current_strings WHERE NOT """ + blank_sql("value") + """
),
per_file AS (SELECT file_name, count(*) AS strings FROM translatable GROUP BY file_name),
done AS (
    SELECT t.lang, t.file_name, count(DISTINCT t.key) AS translated
    FROM target_entries t JOIN translatable s ON s.file_name = t.file_name AND s.key = t.key
    WHERE t.kind = 'string' AND NOT """ + blank_sql("t.value") + """
    GROUP BY t.lang, t.file_name
)
SELECT l.lang, p.file_name, CAST(p.strings AS BIGINT) AS strings,
       CAST(coalesce(d.translated, 0) AS BIGINT) AS translated,
       CAST(p.strings - coalesce(d.translated, 0) AS BIGINT) AS missing,
       CAST(coalesce(d.translated, 0) AS DOUBLE) / p.strings AS share
FROM languages l CROSS JOIN per_file p
LEFT JOIN done d ON d.lang = l.lang AND d.file_name = p.file_name
"""

ORPHAN_TARGET_KEYS_SQL = "WITH RECURSIVE " + AUDIT_CTES + """
SELECT DISTINCT t.lang, t.file_name, t.key, t.kind FROM target_entries t
WHERE EXISTS (SELECT 1 FROM current_files f WHERE f.file_name = t.file_name)
  AND NOT EXISTS (SELECT 1 FROM current_entries c WHERE c.file_name = t.file_name AND c.key = t.key)
"""

STALE_TRANSLATIONS_SQL = "WITH RECURSIVE " + AUDIT_CTES + """
SELECT DISTINCT t.lang, t.file_name, t.key, m.old_value AS old_source, m.value AS new_source,
       t.value AS translated
FROM target_entries t JOIN modified_keys m ON m.file_name = t.file_name AND m.key = t.key
WHERE t.kind = 'string'
"""

PLACEHOLDER_AUDIT_SQL = "WITH RECURSIVE " + AUDIT_CTES + r""",
tokens AS (
    SELECT lang, file_name, key,
           regexp_extract_all(source, '\{\{[A-Za-z0-9_.]+\}\}') AS wanted,
           regexp_extract_all(translated, '\{\{[A-Za-z0-9_.]+\}\}') AS found
    FROM source_pairs
),
audited AS (
    SELECT lang, file_name, key, list_filter(wanted, lambda x: NOT list_contains(found, x)) AS missing
    FROM tokens
)
SELECT lang, file_name, key, missing FROM audited WHERE len(missing) > 0
"""

UNTRANSLATED_AUDIT_SQL = "WITH RECURSIVE " + AUDIT_CTES + r"""
SELECT DISTINCT p.lang, p.file_name, p.key FROM source_pairs p
WHERE p.lang IN (SELECT lang FROM labelled WHERE non_latin)
  AND p.translated = p.source
  AND regexp_full_match(p.source, '[\x20-\x7E]+')
  AND length(p.source) > 8
"""

BLANK_TRANSLATIONS_SQL = "WITH RECURSIVE " + AUDIT_CTES + """
SELECT DISTINCT lang, file_name, key, source FROM source_pairs
WHERE """ + blank_sql("translated") + """ AND NOT """ + blank_sql("source") + """
"""

PROTECTED_TERMS_AUDIT_SQL = "WITH RECURSIVE " + AUDIT_CTES + r""",
lost_terms AS (
    SELECT DISTINCT p.lang, p.file_name, p.key, t.term
    FROM source_pairs p JOIN protected_terms t
      ON regexp_matches(p.source, '(^|[^A-Za-z0-9])' || regexp_escape(t.term) || '($|[^A-Za-z0-9])')
    WHERE NOT contains(p.translated, t.term)
)
SELECT lang, file_name, key, list(term ORDER BY encode(term)) AS lost
FROM lost_terms GROUP BY lang, file_name, key
"""

SOURCE_KEY_COLLISIONS_SQL = "WITH RECURSIVE " + CURRENT_ENTRIES_CTES + r""",
folded AS (
    SELECT file_name, key,
           array_to_string(list_transform(path, lambda x: replace(replace(
               lower(regexp_replace(x, '^[\t\n\x0B\x0C\r\x{85}\p{Z}]+|[\t\n\x0B\x0C\r\x{85}\p{Z}]+$', '', 'g')),
               '\', '\\'), '.', '\.')), '.') AS folded
    FROM current_entries
)
SELECT file_name, folded, list_sort(list(DISTINCT key)) AS keys, CAST(count(DISTINCT key) AS BIGINT) AS n
FROM folded GROUP BY file_name, folded HAVING count(DISTINCT key) >= 2
"""
