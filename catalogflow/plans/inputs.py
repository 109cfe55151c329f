"""Shared derived inputs of the jobs: current source entries, snapshot, targets.

``Inputs`` builds each derived frame once per job and hands the same logical
plan to every consumer, so one job reads each table once per action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.operators import catalog, diff, languages
from catalogflow.sources import tables


class Inputs:
    """Tables of one pipeline state folder and frames derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def revisions(self) -> DataFrame:
        return tables.revisions(self.spark, self.folder)

    @cached_property
    def curr(self) -> DataFrame:
        """Leaves of each file's newest valid revision, parsed once."""
        return materialize(catalog.flatten_current(self.revisions))

    @cached_property
    def curr_strings(self) -> DataFrame:
        return catalog.string_leaves(self.curr)

    @cached_property
    def files_now(self) -> DataFrame:
        return diff.current_files(self.revisions, self.curr)

    @cached_property
    def prev(self) -> DataFrame:
        return tables.snapshot_entries(self.spark, self.folder)

    @cached_property
    def targets(self) -> DataFrame:
        """Target entries with repeated rows once."""
        return tables.target_entries(self.spark, self.folder)

    @cached_property
    def raw_targets(self) -> DataFrame:
        """Target entries as stored, repeated rows included.

        For jobs whose output is deduplicated anyway: joining first and
        removing repeats from the (much smaller) result avoids a shuffle of
        the whole target table.
        """
        return tables.read_table(self.spark, self.folder, "target_entries").drop("updated_at")

    @cached_property
    def target_langs(self) -> DataFrame:
        return tables.target_languages(self.spark, self.folder)

    @cached_property
    def languages(self) -> DataFrame:
        """Every target language (with catalogs or configured), computed once."""
        return materialize(languages.discover_languages(self.target_langs, self.locales))

    @cached_property
    def labels(self) -> DataFrame:
        """Name and non-Latin flag per target language, computed once."""
        return materialize(languages.label_languages(self.languages, self.locales))

    @cached_property
    def replies(self) -> DataFrame:
        return tables.reply_log(self.spark, self.folder)

    @cached_property
    def locales(self) -> DataFrame:
        return tables.locales(self.spark, self.folder)

    @cached_property
    def protected_terms(self) -> DataFrame:
        return tables.protected_terms(self.spark, self.folder)

    @cached_property
    def glossary_files(self) -> DataFrame:
        return tables.glossary_files(self.spark, self.folder)

    @cached_property
    def changes(self) -> DataFrame:
        """Added, modified and deleted keys (unchanged keys dropped), computed once."""
        return materialize(diff.compare_entries(self.curr, self.prev).filter(F.col("change").isNotNull()))

    @cached_property
    def work(self) -> DataFrame:
        return diff.work_set(self.changes)
