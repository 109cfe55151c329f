"""Jobs over a folder of pipeline tables that also write their results.

Each function takes a SparkSession and the folder holding the tables, writes
under a new folder beneath the session's shared state folder (see
``config.shared_dir``), and returns the rows it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow import schemas
from catalogflow.config import fresh_dir, job_dir, materialize
from catalogflow.operators import batching, catalog, diff, glossary, merge, quality, requests, terms, translate, validate
from catalogflow.plans import sync
from catalogflow.plans.queries import DEFAULT_BACKFILL_LANG, ReplyInputs
from catalogflow.sources import reports, tables, versioned


def _state(spark: SparkSession, inputs: ReplyInputs) -> sync.SyncState:
    return sync.SyncState(
        root=fresh_dir(spark, "state"),
        initial_snapshot=inputs.prev,
        initial_targets=inputs.raw_targets,
    )


def ingest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse status and copy count per revision; malformed bodies quarantined."""
    inputs = ReplyInputs(spark, folder)
    return sync.ingest_revisions(inputs.revisions, fresh_dir(spark, "quarantine"))


def reject_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Work strings without any text; each is recorded as a quality issue."""
    work = materialize(quality.reject_blank(ReplyInputs(spark, folder).work))
    quality.qa_findings(work).write.parquet(fresh_dir(spark, "quality-findings"))
    return work.select("file_name", "key", "change", "value")


def init_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh snapshot of every current catalog, written as a new version."""
    inputs = ReplyInputs(spark, folder)
    rows, _ = sync.init_baseline(inputs.revisions, fresh_dir(spark, "state", "snapshot"))
    return rows


def validation_report(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Grade the reply log's replies and write the run's report."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    inputs = ReplyInputs(spark, folder)
    return sync.validation_report(inputs, run_ts, job_dir(spark, "reports"))


def validation_findings(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every issue and warning in the reply log's replies, written into the run's report."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    inputs = ReplyInputs(spark, folder)
    findings = materialize(inputs.detailed_findings())
    status = materialize(inputs.status())
    reports.write_validation_report(status, validate.validation_summary(status), findings, run_ts, job_dir(spark, "reports"))
    return findings


def apply_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Targets with source-deleted keys removed in every language."""
    inputs = ReplyInputs(spark, folder)
    return merge.apply_deletions(inputs.raw_targets, diff.deleted_keys(inputs.changes))


def _candidates_with_paths(inputs: ReplyInputs) -> DataFrame:
    paths = inputs.curr_strings.select("file_name", "key", "path", F.col("ord").alias("position"))
    return inputs.candidates.join(paths, ["file_name", "key"], "left")


def merge_translations(spark: SparkSession, folder: str) -> DataFrame:
    """Targets with the reply log's candidates deep-upserted."""
    inputs = ReplyInputs(spark, folder)
    return merge.merge_translations(inputs.raw_targets, _candidates_with_paths(inputs))


def merge_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Deletions then upserts, written as a new targets version by language."""
    inputs = ReplyInputs(spark, folder)
    merged = merge.merge_replies(inputs.raw_targets, diff.deleted_keys(inputs.changes), _candidates_with_paths(inputs))
    _, path = versioned.write_version(merged, fresh_dir(spark, "state", "targets"), partition_by=["lang"])
    return spark.read.schema(schemas.TARGET_ENTRIES).parquet(path).select(*merge.COLUMNS)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogs a merge of the reply log writes, validation passes and totals, ok."""
    inputs = ReplyInputs(spark, folder)
    touched = merge.touched_catalogs(inputs.raw_targets, diff.deleted_keys(inputs.changes), inputs.candidates)
    return sync.run_summary(touched, validate.validation_summary(inputs.status()))


def retry_snapshot(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Apply the reply log (report, then targets) and write the next snapshot last.

    Keys with an issue in any language keep their previous snapshot rows, so
    the next run requests them again.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    inputs = ReplyInputs(spark, folder)
    state = _state(spark, inputs)
    sync.apply_replies(
        inputs.curr, diff.deleted_keys(inputs.changes), inputs.replies, inputs.labels, state.open(spark), run_ts,
    )
    return versioned.read_latest(spark, state.snapshot_root, schemas.ENTRIES)


def publish_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """One nested JSON document per (lang, file_name), exported as catalog files."""
    inputs = ReplyInputs(spark, folder)
    return sync.publish_catalogs(inputs.targets, fresh_dir(spark, "published-files"))


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Translation requests for the current work, one per batch."""
    inputs = ReplyInputs(spark, folder)
    batched = batching.batch_work(quality.clean_work(inputs.work))
    top = glossary.glossary_top(glossary.glossary_pairs(inputs.curr_strings, inputs.raw_targets, inputs.glossary_files))
    return requests.build_requests(batched, inputs.labels, top, inputs.protected_terms)


def translate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Send every logged request once, with its text as first sent, and store the replies."""
    inputs = ReplyInputs(spark, folder)
    logged = tables.read_table(spark, folder, "request_log").dropDuplicates(["request_id"])
    reqs = logged.select("request_id", "file_name", F.col("batch_no").alias("batch_id"), "items", "langs")
    top = glossary.glossary_top(glossary.glossary_pairs(inputs.curr_strings, inputs.raw_targets, inputs.glossary_files))
    context = requests.shared_context(inputs.labels, top, inputs.protected_terms)
    out = translate.translate_batches(requests.with_prompts(reqs, context), translate.PseudoBackend)
    return translate.store_replies(spark, out, fresh_dir(spark, "replies"))


def sync_run(spark: SparkSession, folder: str) -> DataFrame:
    """One full incremental sync seeded from the folder's snapshot and targets.

    Uses the pseudo-localizing backend; returns the run summary with the
    number of backend calls and the versions written.
    """
    inputs = ReplyInputs(spark, folder)
    state = _state(spark, inputs)
    result = sync.sync_run(
        spark, inputs.revisions, state, inputs.locales, inputs.glossary_files,
        inputs.protected_terms, translate.PseudoBackend,
    )
    return result.summary.select(
        "*",
        F.lit(result.calls).cast("bigint").alias("calls"),
        F.lit(result.targets_version).cast("bigint").alias("targets_version"),
        F.lit(result.snapshot_version).cast("bigint").alias("snapshot_version"),
    )


def add_language(spark: SparkSession, folder: str, lang: str = DEFAULT_BACKFILL_LANG) -> DataFrame:
    """Bring one language up to date through the pseudo-localizing backend; its entries."""
    inputs = ReplyInputs(spark, folder)
    entries = sync.add_language(
        spark, lang, inputs.curr_strings, _state(spark, inputs), inputs.locales, inputs.glossary_files,
        inputs.protected_terms, translate.PseudoBackend,
    )
    return entries.select("lang", "file_name", "key", "kind", "value")


def company_glossary(spark: SparkSession, folder: str) -> DataFrame:
    """The usual translation of every English text, written as the next version of the ``glossary`` table."""
    inputs = ReplyInputs(spark, folder)
    _, path = versioned.write_version(
        glossary.company_glossary(inputs.curr_strings, inputs.raw_targets), job_dir(spark, "glossary")
    )
    return spark.read.parquet(path)


def term_translations(spark: SparkSession, folder: str) -> DataFrame:
    """How recurring words and phrases are translated, written as the next version of the ``terms`` table."""
    inputs = ReplyInputs(spark, folder)
    pairs = terms.text_pairs(catalog.string_leaves(inputs.prev), inputs.raw_targets, inputs.labels)
    _, path = versioned.write_version(terms.term_translations(pairs), job_dir(spark, "terms"))
    return spark.read.parquet(path)
