"""Jobs that write state: baseline, replies, reports, merged targets, snapshot.

State lives in versioned tables under one state folder on shared storage:

* ``snapshot``: source entries accepted as translated, in parts by file;
* ``targets``: flat target catalogs, in parts by language and file, so that a run
  writes only those of edited catalogs;
* ``pending``: current strings whose translation failed, for the next run to ask for;
* ``seen``: the versions of files that runs have taken up;
* ``reports``: validation reports named by run time.

A run writes replies, then the report, targets, pending strings, the snapshot and
the versions seen, and marks each version of a table complete only after its rows
are written, so a failure at any point leaves the previous state readable and the
next run redoes the work. Tables passed in as input are never overwritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from catalogflow import schemas
from catalogflow.config import fresh_dir, materialize
from catalogflow.operators import (
    audits,
    batching,
    catalog,
    diff,
    glossary,
    languages,
    merge,
    quality,
    replies,
    requests,
    revisions,
    snapshot,
    translate,
    validate,
)
from catalogflow.plans.queries import ReplyInputs
from catalogflow.sources import catalog_files, reports, versioned

SNAPSHOT = schemas.ENTRIES
TARGETS = schemas.TARGET_ENTRIES


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# Single-step jobs that write -----------------------------------------------------

def ingest_revisions(revisions_df: DataFrame, quarantine_root: str) -> DataFrame:
    """Check every landed revision and quarantine malformed bodies.

    Writes the malformed revisions (rev_id, file_name, version, copies, body)
    as a new quarantine version and returns one row per rev_id.
    """
    spark = revisions_df.sparkSession
    checked = revisions.ingest_revisions(revisions_df)
    path = fresh_dir(spark, "ingest")
    checked.write.parquet(path)
    stored = spark.read.parquet(path)
    versioned.write_version(
        stored.filter(F.col("status") == "malformed").select("rev_id", "file_name", "version", "copies", "body"),
        quarantine_root,
    )
    return stored.drop("body")


def init_baseline(revisions_df: DataFrame, snapshot_root: str) -> tuple[DataFrame, DataFrame]:
    """Accept the current source as translated.

    Writes every leaf of each file's newest valid revision as a new snapshot
    version, marked complete once written. Returns (snapshot rows, files left
    out because their newest body is not a JSON object).
    """
    spark = revisions_df.sparkSession
    rows = snapshot.baseline(catalog.flatten_current(revisions_df))
    _, path = versioned.write_version(rows, snapshot_root)
    written = spark.read.schema(SNAPSHOT).parquet(path)
    left_out = f"{path}-left-out"
    snapshot.skipped_files(revisions_df, written).write.parquet(left_out)
    return written, spark.read.parquet(left_out)


def validation_report(inputs: ReplyInputs, run_ts: dt.datetime, report_root: str) -> DataFrame:
    """Grade the replies and write the run's report; returns the per-pair rows."""
    spark = inputs.spark
    status_path = fresh_dir(spark, "validation")
    inputs.status().write.parquet(status_path)
    status = spark.read.parquet(status_path)
    findings = inputs.detailed_findings()
    reports.write_validation_report(status, validate.validation_summary(status), findings, run_ts, report_root)
    return status


def publish_catalogs(targets: DataFrame, export_root: str | None = None) -> DataFrame:
    """Nest flat targets into one JSON document per (lang, file_name).

    With ``export_root``, each document is also written to
    ``{export_root}/{lang}/apps/{file_name}``.
    """
    spark = targets.sparkSession
    docs_path = fresh_dir(spark, "published")
    catalog.nest_entries(targets).write.parquet(docs_path)
    docs = spark.read.parquet(docs_path)
    if export_root is not None:
        catalog_files.export_catalogs(docs, export_root)
    return docs


def import_catalogs(spark: SparkSession, source_folder: str, target_root: str) -> tuple[DataFrame, DataFrame]:
    """Load catalog files into flat entries, to move a project onto tables.

    Reads ``{source_folder}/*.json`` and ``{target_root}/{lang}/apps/*.json``.
    Returns (entries, files left out because they are not JSON objects), both
    written: side ('source' with a null lang, or 'target'), lang, file_name,
    key, path, ord, kind, value; and side, lang, file_name.
    """
    file = ["side", "lang", "file_name"]
    sources = catalog_files.scan_source_catalogs(spark, source_folder).select(
        F.lit("source").alias("side"), F.lit(None).cast("string").alias("lang"), "file_name", "body"
    )
    targets = catalog_files.scan_target_catalogs(spark, target_root).withColumn("side", F.lit("target"))
    documents = materialize(sources.unionByName(targets))
    entries = materialize(catalog.flatten_documents(documents, file))
    path = fresh_dir(spark, "unreadable-catalogs")
    unreadable_files(documents, entries, file).write.parquet(path)
    return entries, spark.read.parquet(path)


def unreadable_files(documents: DataFrame, entries: DataFrame, file: list[str]) -> DataFrame:
    """Documents, named by the columns ``file``, that are no JSON object and so gave no ``entries``."""
    is_empty = F.coalesce(F.col("body").rlike(diff.EMPTY_OBJECT_TEXT), F.lit(False))
    loaded = entries.select(*file).distinct().alias("loaded")
    same = [F.col(f"documents.{c}").eqNullSafe(F.col(f"loaded.{c}")) for c in file]
    return documents.filter(~is_empty).select(*file).alias("documents").join(loaded, same, "left_anti")


# The incremental run --------------------------------------------------------------

@dataclass
class RunResult:
    """Outcome of one run; ``summary`` is a one-row DataFrame and ``replies``
    the stored backend replies (None when nothing changed). ``files`` counts the
    files with a version that no run had taken up."""

    summary: DataFrame
    calls: int
    snapshot_version: int | None
    targets_version: int | None
    replies: DataFrame | None = None
    files: int = 0


@dataclass
class SyncState:
    """Where a pipeline keeps its state, and the tables that it starts from.

    ``buckets`` cuts the files of each language; by default there is one for every
    million rows of ``initial_targets``, and eight at least. A table keeps its number.
    """

    root: str
    initial_snapshot: DataFrame | None = None
    initial_targets: DataFrame | None = None
    buckets: int | None = None

    @property
    def snapshot_root(self) -> str:
        return f"{self.root}/snapshot"

    @property
    def targets_root(self) -> str:
        return f"{self.root}/targets"

    @property
    def pending_root(self) -> str:
        return f"{self.root}/pending"

    @property
    def seen_root(self) -> str:
        return f"{self.root}/seen"

    @property
    def reports_root(self) -> str:
        return f"{self.root}/reports"

    def open(self, spark: SparkSession) -> OpenState:
        """The stored tables; the initial ones are stored first, repeated rows once, where there are none yet."""
        buckets = self.buckets
        if buckets is None:
            rows = self.initial_targets.count() if self.initial_targets is not None else 0
            buckets = min(4096, max(8, rows // versioned.BUCKET_ROWS))
        snapshot_table = versioned.PartedTable(spark, self.snapshot_root, SNAPSHOT, ["file_name"], buckets)
        targets_table = versioned.PartedTable(spark, self.targets_root, TARGETS, merge.CATALOG, buckets)
        for table, rows in ((snapshot_table, self.initial_snapshot), (targets_table, self.initial_targets)):
            if rows is not None and table.newest is None:
                table.write(rows, repeated=True)
        pending = versioned.read_latest(spark, self.pending_root, SNAPSHOT)
        pending = spark.createDataFrame([], SNAPSHOT) if pending is None else pending
        return OpenState(self, snapshot_table, targets_table, pending)


@dataclass
class OpenState:
    """The tables of a state while one run reads and writes them."""

    state: SyncState
    snapshot: versioned.PartedTable
    targets: versioned.PartedTable
    pending: DataFrame

    def seen(self) -> DataFrame:
        """The highest version of each file that a run has taken up: file_name, seen_version."""
        spark = self.pending.sparkSession
        try:
            found = spark.read.schema("file_name string, version bigint").parquet(self.state.seen_root)
        except AnalysisException:  # no run has finished yet
            found = spark.createDataFrame([], "file_name string, version bigint")
        return found.groupBy("file_name").agg(F.max("version").alias("seen_version"))


def run_summary(touched: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: written catalogs, passed and total pairs, ok.

    ``touched`` lists the (lang, file_name) catalogs a merge writes and
    ``summary`` is the one-row validation summary.
    """
    written = touched.select("lang", "file_name").distinct().count()
    return summary.select(
        F.lit(written).cast("bigint").alias("written"), "passed", "total", (F.col("failed") == 0).alias("ok")
    )


# DuckDB statement of the run outcome, used to test ``run_summary``: catalogs
# that receive a candidate or lose a row to a deleted path (the path itself or
# anything beneath it), with the validation totals.
RUN_SUMMARY_SQL = "WITH RECURSIVE " + diff.CHANGES_CTES + "," + validate.REPLY_VALIDATION_CTES + """,
touched AS (
    SELECT lang, file_name FROM reply_candidates
    UNION
    SELECT t.lang, t.file_name FROM target_entries t
    JOIN deleted_keys d ON d.file_name = t.file_name
    WHERE len(t.path) >= len(d.path) AND t.path[1:len(d.path)] = d.path
)
SELECT CAST((SELECT count(*) FROM touched) AS BIGINT) AS written,
       CAST(count(*) FILTER (WHERE issues = 0) AS BIGINT) AS passed,
       CAST(count(*) AS BIGINT) AS total,
       count(*) FILTER (WHERE issues > 0) = 0 AS ok
FROM pair_status
"""


def unseen_revisions(revisions_df: DataFrame, tables: OpenState) -> DataFrame:
    """The newest revision of each file that no run has taken up yet.

    Only its version decides, so a broken newest body counts, and an older version
    that lands late never replaces a newer one. Bodies of other files are not parsed.
    """
    held = tables.snapshot.read().groupBy("file_name").agg(F.max("version").alias("held_version"))
    newest = revisions.latest_revisions(revisions_df)
    known = newest.join(tables.seen(), "file_name", "left").join(held, "file_name", "left")
    is_new = F.coalesce(F.col("version") > F.col("seen_version"), F.lit(True))
    return known.where(is_new & F.coalesce(F.col("version") >= F.col("held_version"), F.lit(True))).select(newest.columns)


def waiting_entries(tables: OpenState, fresh: DataFrame) -> DataFrame:
    """Entries of files that have pending strings but no new revision.

    They are the accepted entries with the pending strings in their place, so that
    change detection finds just these.
    """
    pending = tables.pending.join(fresh.select("file_name"), "file_name", "left_anti").select(*SNAPSHOT.fieldNames())
    files = pending.select("file_name").distinct()
    accepted = tables.snapshot.read(tables.snapshot.parts(files)).join(files, "file_name", "left_semi")
    return accepted.join(pending.select("file_name", "key"), ["file_name", "key"], "left_anti").unionByName(pending)


def call_backend(
    batched: DataFrame,
    labels: DataFrame,
    pairs: DataFrame,
    protected_terms: DataFrame,
    backend_factory: Callable[[], translate.TranslationBackend],
    parallelism: int | None = None,
) -> DataFrame:
    """Ask for the batched strings in all labelled languages and store the replies."""
    spark = batched.sparkSession
    reqs = requests.build_requests(batched, labels, glossary.glossary_top(pairs), protected_terms)
    called = translate.translate_batches(reqs, backend_factory, parallelism, fresh_dir(spark, "run", "calls"))
    return translate.store_replies(spark, called, fresh_dir(spark, "run", "replies"))


def sync_run(
    spark: SparkSession,
    revisions_df: DataFrame,
    state: SyncState,
    locales: DataFrame,
    glossary_files: DataFrame,
    protected_terms: DataFrame,
    backend_factory: Callable[[], translate.TranslationBackend],
    run_ts: dt.datetime | None = None,
    parallelism: int | None = None,
) -> RunResult:
    """One incremental sync of the files with a new revision in ``revisions_df``.

    Detects changes against the snapshot, screens them, translates the clean
    strings in batches of 25 through the backend, validates the replies,
    deletes removed keys and merges the translations into every language,
    then advances the snapshot, holding back keys with issues. Every run asks again
    for the strings that failed in an earlier one, whichever files it is given.
    With no change it calls nothing. Validation reports but never blocks the merge.
    """
    run_ts = run_ts or _utc_now()
    tables = state.open(spark)
    fresh = materialize(unseen_revisions(revisions_df, tables))
    # Every later step reads the current entries, so they are written once.
    curr = materialize(catalog.flatten_documents(fresh).select(*SNAPSHOT.fieldNames()).unionByName(waiting_entries(tables, fresh)))
    files = curr.select("file_name").distinct()
    prev = tables.snapshot.read(tables.snapshot.parts(files)).join(files, "file_name", "left_semi")
    changes = materialize(diff.compare_entries(curr, prev).filter(F.col("change").isNotNull()))

    def finish(result: RunResult) -> RunResult:
        result.files = fresh.count()
        if result.files:
            fresh.select("file_name", "version").write.mode("append").parquet(state.seen_root)
        return result

    if changes.isEmpty():
        empty = spark.createDataFrame([(0, 0, 0, True)], "written bigint, passed bigint, total bigint, ok boolean")
        return finish(RunResult(empty, 0, None, None))

    work = diff.work_set(changes)
    quality.qa_findings(work).write.parquet(fresh_dir(spark, "quality-findings"))
    targets = tables.targets.read()
    labels = materialize(languages.label_languages(languages.discover_languages(targets, locales), locales))
    # Reference files give examples whether or not they have changed.
    references = tables.snapshot.read().join(glossary_files, "file_name", "left_semi").join(files, "file_name", "left_anti")
    examples = catalog.string_leaves(curr.unionByName(references))
    stored = call_backend(
        batching.batch_work(quality.clean_work(work)), labels, glossary.glossary_pairs(examples, targets, glossary_files),
        protected_terms, backend_factory, parallelism,
    )
    applied = apply_replies(curr, diff.deleted_keys(changes), stored, labels, tables, run_ts)
    return finish(RunResult(applied.summary, stored.count(), applied.snapshot_version, applied.targets_version, stored))


@dataclass
class Judged:
    """Replies as candidates, with their grades and the keys (file_name, key) that failed."""

    candidates: DataFrame
    status: DataFrame
    summary: DataFrame
    issues: DataFrame


def judge_replies(reply_rows: DataFrame, curr_strings: DataFrame, labels: DataFrame, run_ts: dt.datetime, reports_root: str) -> Judged:
    """Validate replies and write the run's report.

    Candidates come with the path and position of their key in the source.
    """
    latest = materialize(replies.latest_attempts(reply_rows))
    found = materialize(replies.explode_replies(replies.parsed_replies(latest)))
    expected = validate.expected_pairs(latest)
    no_output = validate.missing_outputs(expected, found)
    lost_keys = validate.missing_keys(latest, found)
    lost_tokens = validate.missing_placeholders(found, curr_strings)
    untranslated = validate.flag_untranslated(found, curr_strings, labels)
    status = materialize(validate.validation_status(expected, no_output, lost_keys, lost_tokens, untranslated))
    findings = validate.validation_findings(no_output, lost_keys, lost_tokens, untranslated, found, curr_strings)
    summary = validate.validation_summary(status)
    reports.write_validation_report(status, summary, findings, run_ts, reports_root)
    places = curr_strings.select("file_name", "key", "path", F.col("ord").alias("position"))
    candidates = materialize(found.join(places, ["file_name", "key"], "left"))
    return Judged(candidates, status, summary, materialize(validate.issue_keys(latest, no_output, lost_keys, lost_tokens)))


@dataclass
class Applied:
    """What applying one set of replies wrote."""

    summary: DataFrame
    status: DataFrame
    targets_version: int | None
    snapshot_version: int


def merge_into_targets(table: versioned.PartedTable, deleted: DataFrame | None, candidates: DataFrame) -> tuple[int | None, DataFrame]:
    """Apply edits to the stored targets; returns the new version and the catalogs (lang, file_name) written.

    Reads and writes only the parts that hold edited catalogs. Without any there is no
    new version.
    """
    scope = materialize(merge.edited_catalogs(table.read(), deleted, candidates))
    marked = merge.mark_edits(table.read(table.parts(scope)), scope, deleted, candidates)
    written = materialize(merge.written_catalogs(marked))
    changed = table.parts(written)
    if not changed:
        return None, written
    rows = merge.edited_rows(marked).join(written, merge.CATALOG, "left_semi").select(*merge.COLUMNS)
    others = table.read(changed).join(written, merge.CATALOG, "left_anti").select(*merge.COLUMNS)
    return table.write(rows.unionByName(others), changed), written


def advance_snapshot(tables: OpenState, curr: DataFrame, issues: DataFrame) -> int:
    """Note the strings to ask for again, then accept the other entries of the files in ``curr``."""
    files = curr.select("file_name").distinct()
    held = catalog.string_leaves(curr).join(issues, ["file_name", "key"], "left_semi").select(*SNAPSHOT.fieldNames())
    pending = materialize(tables.pending.join(files, "file_name", "left_anti").select(*SNAPSHOT.fieldNames()).unionByName(held))
    if not (pending.isEmpty() and tables.pending.isEmpty()):
        versioned.write_version(pending, tables.state.pending_root)
    changed = tables.snapshot.parts(files)
    return tables.snapshot.write(snapshot.retry_snapshot(curr, tables.snapshot.read(changed), issues), changed)


def apply_replies(
    curr: DataFrame,
    deleted: DataFrame,
    reply_rows: DataFrame,
    labels: DataFrame,
    tables: OpenState,
    run_ts: dt.datetime,
) -> Applied:
    """Validate replies, write the report, merge into targets, advance the snapshot.

    ``curr`` holds the entries of the files that the run is about. Deletions come
    before upserts, and the snapshot is written last, with failed keys held back.
    """
    judged = judge_replies(reply_rows, catalog.string_leaves(curr), labels, run_ts, tables.state.reports_root)
    targets_version, written = merge_into_targets(tables.targets, deleted, judged.candidates)
    snapshot_version = advance_snapshot(tables, curr, judged.issues)
    return Applied(run_summary(written, judged.summary), judged.status, targets_version, snapshot_version)


def add_language(
    spark: SparkSession,
    lang: str,
    curr_strings: DataFrame,
    state: SyncState,
    locales: DataFrame,
    glossary_files: DataFrame,
    protected_terms: DataFrame,
    backend_factory: Callable[[], translate.TranslationBackend],
) -> DataFrame:
    """Translate every source string that ``lang`` lacks and build its catalogs.

    Only this language is asked for and only its files are written; the snapshot
    stays as it is. A string whose call failed is still missing afterwards, so
    another run asks for it again, and only for such strings. Returns the language's
    target entries.
    """
    table = state.open(spark).targets
    own = table.read().filter(F.col("lang") == lang)
    lacking = batching.plan_full(audits.missing_translations(curr_strings, own, lang))
    batched = materialize(lacking.withColumn("change", F.lit(diff.ADDED)))
    if batched.isEmpty():
        return own
    labels = languages.label_languages(spark.createDataFrame([(lang,)], "lang string"), locales)
    stored = call_backend(batched, labels, glossary.glossary_pairs(curr_strings, own, glossary_files), protected_terms, backend_factory)
    found = replies.explode_replies(replies.parsed_replies(replies.latest_attempts(stored)))
    places = batched.select("file_name", "key", "path", F.col("ord").alias("position"))
    merge_into_targets(table, None, materialize(found.join(places, ["file_name", "key"])))
    return table.read().filter(F.col("lang") == lang)
