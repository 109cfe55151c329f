"""Read-only jobs over a folder of pipeline tables.

Each function takes a SparkSession and the folder holding the tables
(``catalog_revisions``, ``snapshot_entries``, ``target_entries``,
``reply_log``, ``locales``, ``protected_terms``, ``glossary_files``) and
returns a DataFrame. Jobs that also write state live in ``plans.sync`` and
``streaming``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.operators import (
    audits,
    catalog,
    diff,
    history,
    languages,
    replies,
    revisions,
    validate,
)
from catalogflow.plans.inputs import Inputs

# Language planned by the backfill job when none is given.
DEFAULT_BACKFILL_LANG = "pl"


# Source catalogs --------------------------------------------------------------

def flatten_current(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves of each file's newest valid revision, in document order."""
    return Inputs(spark, folder).curr


def current_strings(spark: SparkSession, folder: str) -> DataFrame:
    """String leaves of the current source: file_name, key, ord, value."""
    return Inputs(spark, folder).curr_strings.select("file_name", "key", "ord", "value")


def extract_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed placeholder token of each source string, in order."""
    from catalogflow.functions.text import placeholder_tokens

    strings = Inputs(spark, folder).curr_strings
    return strings.select(
        "file_name", "key", F.posexplode(placeholder_tokens("value")).alias("pos", "token")
    ).select("file_name", "key", F.col("pos").cast("bigint").alias("pos"), "token")


def source_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of one file that only differ by letter case or edge white space."""
    return audits.source_key_collisions(Inputs(spark, folder).curr)


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions that landed after a newer version of their file."""
    return revisions.late_revisions(Inputs(spark, folder).revisions)


def source_history(spark: SparkSession, folder: str) -> DataFrame:
    """What every source string said over all revisions, from when to when."""
    return history.source_history(Inputs(spark, folder).revisions)


# Languages ---------------------------------------------------------------------

def discover_languages(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return languages.discover_languages(inputs.target_langs, inputs.locales)


def label_languages(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return languages.label_languages(languages.discover_languages(inputs.target_langs, inputs.locales), inputs.locales)


# Change detection and screening -----------------------------------------------

def new_files(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return diff.new_files(inputs.files_now, inputs.curr, inputs.prev)


def added_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diff.added_keys(Inputs(spark, folder).changes)


def modified_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diff.modified_keys(Inputs(spark, folder).changes)


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diff.deleted_keys(Inputs(spark, folder).changes)


def work_set(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).work.select("file_name", "key", "change", "ord", "value")


def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return diff.change_summary(inputs.changes, diff.new_files(inputs.files_now, inputs.curr, inputs.prev))


# Glossary -----------------------------------------------------------------------


# Replies and validation ----------------------------------------------------------

class ReplyInputs(Inputs):
    """Inputs plus the frames derived from the reply log."""

    @cached_property
    def latest(self) -> DataFrame:
        return replies.latest_attempts(self.replies)

    @cached_property
    def parsed(self) -> DataFrame:
        """Latest attempts with their replies parsed once."""
        return materialize(replies.parsed_replies(self.latest))

    @cached_property
    def candidates(self) -> DataFrame:
        return materialize(replies.explode_replies(self.parsed))

    @cached_property
    def expected(self) -> DataFrame:
        return validate.expected_pairs(self.latest)

    def findings(self):
        no_output = validate.missing_outputs(self.expected, self.candidates)
        lost_keys = validate.missing_keys(self.latest, self.candidates)
        lost_tokens = validate.missing_placeholders(self.candidates, self.curr_strings)
        untranslated = validate.flag_untranslated(self.candidates, self.curr_strings, self.labels)
        return no_output, lost_keys, lost_tokens, untranslated

    def status(self) -> DataFrame:
        return validate.validation_status(self.expected, *self.findings())

    def detailed_findings(self) -> DataFrame:
        return validate.validation_findings(*self.findings(), self.candidates, self.curr_strings)


def extract_reply_json(spark: SparkSession, folder: str) -> DataFrame:
    return replies.extract_reply_json(ReplyInputs(spark, folder).parsed)


def explode_replies(spark: SparkSession, folder: str) -> DataFrame:
    return ReplyInputs(spark, folder).candidates


def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return replies.failed_requests(ReplyInputs(spark, folder).parsed)


def token_usage(spark: SparkSession, folder: str) -> DataFrame:
    return replies.token_usage(ReplyInputs(spark, folder).replies)


def missing_outputs(spark: SparkSession, folder: str) -> DataFrame:
    inputs = ReplyInputs(spark, folder)
    return validate.missing_outputs(inputs.expected, inputs.candidates)


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    inputs = ReplyInputs(spark, folder)
    return validate.missing_keys(inputs.latest, inputs.candidates)


def missing_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    inputs = ReplyInputs(spark, folder)
    return validate.missing_placeholders(inputs.candidates, inputs.curr_strings)


def flag_untranslated(spark: SparkSession, folder: str) -> DataFrame:
    inputs = ReplyInputs(spark, folder)
    return validate.flag_untranslated(inputs.candidates, inputs.curr_strings, inputs.labels)


def validation_status(spark: SparkSession, folder: str) -> DataFrame:
    return ReplyInputs(spark, folder).status()


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validation_summary(ReplyInputs(spark, folder).status())


# Whole-catalog audits -------------------------------------------------------------

def target_coverage(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return audits.target_coverage(inputs.curr_strings, inputs.raw_targets, inputs.languages)


def orphan_target_keys(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return audits.orphan_target_keys(inputs.curr, inputs.raw_targets)


def stale_translations(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return audits.stale_translations(diff.modified_keys(inputs.changes), inputs.raw_targets)


def placeholder_audit(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return audits.placeholder_audit(inputs.curr_strings, inputs.raw_targets)


def untranslated_audit(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return audits.untranslated_audit(inputs.curr_strings, inputs.raw_targets, inputs.labels)


def blank_translations(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return audits.blank_translations(inputs.curr_strings, inputs.raw_targets)


def protected_terms_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Translations that lost a product name which must stay as written."""
    inputs = Inputs(spark, folder)
    return audits.protected_terms_audit(inputs.curr_strings, inputs.raw_targets, inputs.protected_terms)
