"""Every table job compared with the brute-force statements in ``brute.py``.

Runs on the small scale tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalogflow.plans import jobs
from catalogflow.plans import queries as q
from tests.conftest import data_dir
from tests import brute

FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def spark_rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows(items):
    return Counter(tuple(_norm(x) for x in item) for item in items)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = data_dir(request.param)
    return folder, brute.load(folder)


def test_flatten_current(spark, case):
    folder, t = case
    cols = ["file_name", "key", "path", "ord", "kind", "value", "version"]
    exp = brute.flatten_current(t)
    assert spark_rows(q.flatten_current(spark, folder), cols) == rows(exp[cols].itertuples(index=False))


def test_current_strings_and_placeholders(spark, case):
    folder, t = case
    cur = brute.flatten_current(t)
    s = cur[cur.kind == "string"]
    cols = ["file_name", "key", "ord", "value"]
    assert spark_rows(q.current_strings(spark, folder), cols) == rows(s[cols].itertuples(index=False))
    exp = [(r.file_name, r.key, i, tok) for r in s.itertuples() for i, tok in enumerate(brute.tokens(r.value))]
    assert spark_rows(q.extract_placeholders(spark, folder), ["file_name", "key", "pos", "token"]) == rows(exp)


def test_diff(spark, case):
    folder, t = case
    curr, new, added, modified, deleted = brute.changes(t)
    assert spark_rows(q.added_keys(spark, folder), ["file_name", "key", "ord", "value"]) == rows(
        (r.file_name, r.key, r.ord, r.value) for r in added)
    assert spark_rows(
        q.modified_keys(spark, folder), ["file_name", "key", "ord", "old_kind", "old_value", "value"]
    ) == rows((r.file_name, r.key, r.ord, p.kind, p.value, r.value) for r, p in modified)
    assert spark_rows(q.deleted_keys(spark, folder), ["file_name", "key", "path", "old_value"]) == rows(
        (p.file_name, p.key, list(p.path), p.value) for p in deleted)
    prev_files = set(t["snapshot_entries"].file_name)
    new_files = [f for f in brute.valid_files(t) if f not in prev_files]
    strings = Counter(r.file_name for r in curr.itertuples() if r.kind == "string")
    assert spark_rows(q.new_files(spark, folder), ["file_name", "strings"]) == rows(
        (f, strings.get(f, 0)) for f in new_files)
    summary = {}
    for f in new_files:
        summary[f] = [True, 0, 0, 0]
    for r in new + added:
        summary.setdefault(r.file_name, [r.file_name in new_files, 0, 0, 0])[1] += 1
    for r, _ in modified:
        summary.setdefault(r.file_name, [False, 0, 0, 0])[2] += 1
    for p in deleted:
        summary.setdefault(p.file_name, [False, 0, 0, 0])[3] += 1
    assert spark_rows(
        q.change_summary(spark, folder), ["file_name", "is_new", "added", "modified", "deleted"]
    ) == rows((f, *v) for f, v in summary.items())


def test_languages(spark, case):
    folder, t = case
    lab = brute.labels(t)
    has = set(t["target_entries"].lang)
    assert spark_rows(q.discover_languages(spark, folder), ["lang", "has_catalogs"]) == rows(
        (lang, lang in has) for lang in lab)
    assert spark_rows(q.label_languages(spark, folder), ["lang", "name", "non_latin"]) == rows(
        (lang, n, nl) for lang, (n, nl) in lab.items())


def test_replies(spark, case):
    folder, t = case
    latest = brute.latest_replies(t)
    exp = []
    for r in latest.values():
        obj = brute.reply_obj(r.reply_text)
        exp.append((r.request_id, r.file_name, obj is not None, len(obj) if obj is not None else None))
    assert spark_rows(q.extract_reply_json(spark, folder), ["request_id", "file_name", "ok", "members"]) == rows(exp)
    cand = brute.candidates(t)
    assert spark_rows(q.explode_replies(spark, folder), ["lang", "file_name", "key", "value", "request_id"]) == rows(
        (*k, *v) for k, v in cand.items())
    log = t["reply_log"]
    attempts = log.drop_duplicates(subset=["request_id", "received_at"]).groupby("request_id").size().to_dict()
    failed = []
    for r in latest.values():
        reason = "error" if r.error is not None else ("no_json" if brute.reply_obj(r.reply_text) is None else None)
        if reason:
            failed.append((r.request_id, r.file_name, r.batch_no, reason, attempts[r.request_id], list(r.requested_keys)))
    assert spark_rows(
        q.failed_requests(spark, folder), ["request_id", "file_name", "batch_no", "reason", "attempts", "keys"]
    ) == rows(failed)


def test_token_usage(spark, case):
    folder, t = case
    log = t["reply_log"].drop_duplicates(subset=["request_id", "received_at"])
    groups = {}
    for r in log.itertuples():
        for key in [(r.file_name, r.batch_no), (r.file_name, None), (None, None)]:
            g = groups.setdefault(key, [0, 0, 0, 0])
            g[0] += 1
            g[1] += 0 if pd_null(r.input_tokens) else int(r.input_tokens)
            g[2] += 0 if pd_null(r.output_tokens) else int(r.output_tokens)
            g[3] += 1 if pd_null(r.input_tokens) or pd_null(r.output_tokens) else 0
    cols = ["file_name", "batch_no", "calls", "input_tokens", "output_tokens", "unreported"]
    assert spark_rows(q.token_usage(spark, folder), cols) == rows((*k, *v) for k, v in groups.items())


def pd_null(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_validation(spark, case):
    folder, t = case
    no_out, lost, lost_tok, untr, status = brute.validation(t)
    assert spark_rows(q.missing_outputs(spark, folder), ["lang", "file_name"]) == rows(no_out)
    assert spark_rows(q.missing_keys(spark, folder), ["lang", "file_name", "key"]) == rows(lost)
    assert spark_rows(q.missing_placeholders(spark, folder), ["lang", "file_name", "key", "missing"]) == rows(
        (*k, v) for k, v in lost_tok.items())
    assert spark_rows(q.flag_untranslated(spark, folder), ["lang", "file_name", "key"]) == rows(untr)
    assert spark_rows(
        q.validation_status(spark, folder), ["lang", "file_name", "status", "issues", "warnings"]
    ) == rows((*k, *v) for k, v in status.items())
    passed = sum(1 for v in status.values() if v[0] != "fail")
    failed = sum(1 for v in status.values() if v[0] == "fail")
    warns = sum(v[2] for v in status.values() if v[0] != "fail")
    assert spark_rows(q.validation_summary(spark, folder), ["total", "passed", "failed", "warnings"]) == rows(
        [(len(status), passed, failed, warns)])


def test_missing_outputs_where_there_are_some(spark):
    folder = data_dir("sf0.001")
    expected = rows(brute.validation(brute.load(folder))[0])
    assert spark_rows(q.missing_outputs(spark, folder), ["lang", "file_name"]) == expected != Counter()


def test_audits(spark, case):
    folder, t = case
    cur = brute.flatten_current(t)
    strings = {(r.file_name, r.key): r.value for r in cur.itertuples() if r.kind == "string"}
    keys = {(r.file_name, r.key) for r in cur.itertuples()}
    files = set(cur.file_name)
    tg = brute.targets_distinct(t)
    lab = brute.labels(t)
    orphans = [(r.lang, r.file_name, r.key, r.kind) for r in tg.itertuples()
               if r.file_name in files and (r.file_name, r.key) not in keys]
    assert spark_rows(q.orphan_target_keys(spark, folder), ["lang", "file_name", "key", "kind"]) == rows(orphans)
    ph, un, bl = [], [], []
    for r in tg.itertuples():
        src = strings.get((r.file_name, r.key))
        if r.kind != "string" or src is None:
            continue
        m = brute.missing(src, r.value)
        if m:
            ph.append((r.lang, r.file_name, r.key, m))
        if lab[r.lang][1] and brute.untranslated(src, r.value):
            un.append((r.lang, r.file_name, r.key))
        if brute.is_blank(r.value) and not brute.is_blank(src):
            bl.append((r.lang, r.file_name, r.key, src))
    assert spark_rows(q.placeholder_audit(spark, folder), ["lang", "file_name", "key", "missing"]) == rows(ph)
    assert spark_rows(q.untranslated_audit(spark, folder), ["lang", "file_name", "key"]) == rows(un)
    assert spark_rows(q.blank_translations(spark, folder), ["lang", "file_name", "key", "source"]) == rows(bl)
    _, _, _, modified, _ = brute.changes(t)
    mod = {(r.file_name, r.key): (p.value, r.value) for r, p in modified}
    stale = [(r.lang, r.file_name, r.key, *mod[(r.file_name, r.key)], r.value) for r in tg.itertuples()
             if r.kind == "string" and (r.file_name, r.key) in mod]
    cols = ["lang", "file_name", "key", "old_source", "new_source", "translated"]
    assert spark_rows(q.stale_translations(spark, folder), cols) == rows(stale)
    translatable = {k for k, v in strings.items() if not brute.is_blank(v)}
    per_file = Counter(f for f, _ in translatable)
    done = Counter((r.lang, r.file_name) for r in tg.itertuples()
                   if r.kind == "string" and not brute.is_blank(r.value) and (r.file_name, r.key) in translatable)
    cov = [(lang, f, n, done[(lang, f)], n - done[(lang, f)], done[(lang, f)] / n)
           for lang in lab for f, n in per_file.items()]
    cols = ["lang", "file_name", "strings", "translated", "missing", "share"]
    assert spark_rows(q.target_coverage(spark, folder), cols) == rows(cov)


def test_collisions_and_late(spark, case):
    folder, t = case
    import re as _re
    cur = brute.flatten_current(t)
    groups = {}
    for r in cur.itertuples():
        folded = ".".join(brute.esc(_re.sub(r"^\s+|\s+$", "", p).lower()) for p in r.path)
        groups.setdefault((r.file_name, folded), set()).add(r.key)
    exp = [(f, k, sorted(v), len(v)) for (f, k), v in groups.items() if len(v) > 1]
    assert spark_rows(q.source_key_collisions(spark, folder), ["file_name", "folded", "keys", "n"]) == rows(exp)
    revs = t["catalog_revisions"].drop_duplicates(subset=["rev_id", "ingested_at"])
    late = []
    for r in revs.itertuples():
        same = revs[revs.file_name == r.file_name]
        before = same[same.ingested_at < r.ingested_at]
        if len(before) == 0:
            continue
        newer = before.version.max()
        if newer <= r.version:
            continue
        first = same[same.version == newer].ingested_at.min()
        late.append((r.rev_id, r.file_name, r.version, r.ingested_at.to_pydatetime().replace(tzinfo=None),
                     newer, int((r.ingested_at - first).total_seconds() // 1)))
    cols = ["rev_id", "file_name", "version", "ingested_at", "newer_version", "behind_seconds"]
    got = spark_rows(q.late_revisions(spark, folder), cols)
    assert got == rows(late)


def test_ingest_revisions(spark, case):
    folder, t = case
    revs = t["catalog_revisions"]
    exp = []
    for rev_id, g in revs.groupby("rev_id"):
        r = g.iloc[0]
        obj = brute.parse(r.body)
        exp.append((rev_id, r.file_name, r.version, len(g), "ok" if obj is not None else "malformed",
                    None if obj is None else _has_repeat(r.body),
                    None if obj is None else len(brute.leaves(obj))))
    cols = ["rev_id", "file_name", "version", "copies", "status", "repeated_name", "leaves"]
    assert spark_rows(jobs.ingest_revisions(spark, folder), cols) == rows(exp)


def _has_repeat(body):
    import json as _json
    found = []

    def hook(pairs):
        names = [k for k, _ in pairs]
        if len(names) != len(set(names)):
            found.append(True)
        return dict(pairs)

    _json.loads(body, object_pairs_hook=hook)
    return bool(found)


def test_source_history(spark, case):
    folder, t = case
    cols = ["file_name", "key", "value", "first_version", "valid_from", "next_version", "valid_to", "ended"]
    times = {c: F.unix_micros(c).alias(c) for c in ("valid_from", "valid_to")}
    found = Counter(tuple(r) for r in q.source_history(spark, folder).select(*[times.get(c, c) for c in cols]).collect())
    assert found == Counter(tuple(v.value // 1000 if hasattr(v, "value") else v for v in row) for row in brute.source_history(t)) != Counter()


@pytest.mark.parametrize("job, deletions, upserts", [("apply_deletions", True, False), ("merge_translations", False, True), ("merge_replies", True, True)])
def test_edits(spark, case, job, deletions, upserts):
    folder, t = case
    found = getattr(jobs, job)(spark, folder)
    assert spark_rows(found, ["lang", "file_name", "path", "kind", "value"]) == rows(brute.edited_targets(t, deletions, upserts))
    assert found.select("lang", "file_name", "ord").distinct().count() == found.count()


def test_publish_catalogs(spark, case):
    folder, t = case
    found = {(r.lang, r.file_name): r.json for r in jobs.publish_catalogs(spark, folder).collect()}
    entries = [(*name, p, kind, value) for name, text in found.items() for p, kind, value in brute.leaves(json.loads(text))]
    assert rows(entries) == rows(brute.edited_targets(t, False, False))
    assert all(text == json.dumps(json.loads(text), ensure_ascii=False, indent=2) + "\n" for text in found.values())
