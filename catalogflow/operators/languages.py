"""Target languages: discovered from the catalogs plus configured ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def discover_languages(targets: DataFrame, locales: DataFrame) -> DataFrame:
    """Every language with catalogs or configured: lang, has_catalogs.

    A configured language without catalogs yet is listed too, which a scan of
    the catalogs alone cannot see. ``targets`` needs only a ``lang`` column.
    """
    seen = targets.select("lang").distinct().withColumn("has_catalogs", F.lit(True))
    configured = locales.select("lang").filter(F.col("lang").isNotNull()).distinct()
    return (
        seen.join(configured, "lang", "full_outer")
        .select("lang", F.coalesce("has_catalogs", F.lit(False)).alias("has_catalogs"))
        .orderBy("lang")
    )


def label_languages(languages: DataFrame, locales: DataFrame) -> DataFrame:
    """Display name and non-Latin flag per language: lang, name, non_latin.

    An unknown code, or one without a display name, is named by its code and
    counted as Latin script.
    """
    names = locales.select("lang", "display_name", "non_latin")
    return languages.select("lang").join(names, "lang", "left").select(
        "lang",
        F.coalesce("display_name", "lang").alias("name"),
        F.coalesce("non_latin", F.lit(False)).alias("non_latin"),
    )


# DuckDB statements of the language list and labels, used to test the jobs
# above. The common table expressions define ``languages`` and ``labelled``.
LANGUAGES_CTES = """
languages AS (
    SELECT lang, bool_or(has_catalogs) AS has_catalogs FROM (
        SELECT DISTINCT lang, true AS has_catalogs FROM target_entries
        UNION ALL
        SELECT lang, false FROM locales
    ) GROUP BY lang
),
labelled AS (
    SELECT l.lang, coalesce(c.display_name, l.lang) AS name, coalesce(c.non_latin, false) AS non_latin
    FROM languages l LEFT JOIN locales c ON c.lang = l.lang
)
"""

DISCOVER_LANGUAGES_SQL = "WITH " + LANGUAGES_CTES + """
SELECT lang, has_catalogs FROM languages ORDER BY lang
"""

LABEL_LANGUAGES_SQL = "WITH " + LANGUAGES_CTES + """
SELECT lang, name, non_latin FROM labelled
"""
