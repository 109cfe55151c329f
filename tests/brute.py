"""Brute-force, single-process statements of what the jobs return.

Written with plain Python loops over the tables read by pandas, separately
from the Spark code, to check its results on small data. Slow by design.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pandas as pd

BLANK_CHARS = set("\t\n\x0b\x0c\r\u2028\u2029\ufeff")
TOKEN = re.compile(r"\{\{[A-Za-z0-9_.]+\}\}")


def load(folder: str) -> dict[str, pd.DataFrame]:
    names = ["locales", "protected_terms", "glossary_files", "catalog_revisions",
             "snapshot_entries", "target_entries", "reply_log"]
    return {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in names}


def is_blank(s: str) -> bool:
    import unicodedata
    return all(ch in BLANK_CHARS or unicodedata.category(ch) == "Zs" for ch in s)


def parse(body):
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def num(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if math.isfinite(v) and v == int(v) and abs(v) < 1e21:
        return str(int(v))
    return repr(v)


def compact(v):
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if v is None:
        return "null"
    if isinstance(v, (bool, int, float)):
        return num(v)
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v.items()) + "}"


def esc(name):
    return name.replace("\\", "\\\\").replace(".", "\\.")


def leaves(obj, prefix=()):
    out = []
    for k, v in obj.items():
        p = prefix + (k,)
        if isinstance(v, dict) and v:
            out.extend(leaves(v, p))
        elif isinstance(v, dict):
            out.append((p, "empty_object", "{}"))
        elif isinstance(v, str):
            out.append((p, "string", v))
        elif v is None:
            out.append((p, "null", "null"))
        elif isinstance(v, bool):
            out.append((p, "boolean", "true" if v else "false"))
        elif isinstance(v, (int, float)):
            out.append((p, "number", num(v)))
        else:
            out.append((p, "array", compact(v)))
    return out


def latest(revs: pd.DataFrame) -> dict[str, dict]:
    best = {}
    for r in revs.itertuples(index=False):
        cur = best.get(r.file_name)
        if cur is None or (r.version, r.rev_id) > (cur["version"], cur["rev_id"]):
            best[r.file_name] = {"version": r.version, "rev_id": r.rev_id, "body": r.body,
                                 "committed_at": r.committed_at}
    return best


def flatten_current(t) -> pd.DataFrame:
    rows = []
    for f, r in latest(t["catalog_revisions"]).items():
        obj = parse(r["body"])
        if obj is None:
            continue
        for i, (p, kind, value) in enumerate(leaves(obj)):
            rows.append((f, ".".join(esc(x) for x in p), list(p), i, kind, value, r["version"]))
    return pd.DataFrame(rows, columns=["file_name", "key", "path", "ord", "kind", "value", "version"])


def valid_files(t) -> set:
    return {f for f, r in latest(t["catalog_revisions"]).items() if parse(r["body"]) is not None}


def _index(df, *cols):
    return {tuple(getattr(r, c) for c in cols): r for r in df.itertuples(index=False)}


def changes(t):
    curr = flatten_current(t)
    prev = t["snapshot_entries"]
    cidx = _index(curr, "file_name", "key")
    pidx = _index(prev, "file_name", "key")
    cfiles, pfiles = set(curr.file_name), set(prev.file_name)
    new, added, modified, deleted = [], [], [], []
    for (f, k), r in cidx.items():
        if r.kind != "string":
            continue
        if f not in pfiles:
            new.append(r)
            continue
        p = pidx.get((f, k))
        if p is None or p.kind == "empty_object":
            added.append(r)
        elif p.kind != r.kind or p.value != r.value:
            modified.append((r, p))
    for (f, k), p in pidx.items():
        if p.kind != "string" or f not in cfiles:
            continue
        c = cidx.get((f, k))
        if c is None or c.kind == "empty_object":
            deleted.append(p)
    return curr, new, added, modified, deleted


def work_set(t):
    _, new, added, modified, _ = changes(t)
    rows = [(r.file_name, r.key, "added", r.ord, r.value) for r in new + added]
    rows += [(r.file_name, r.key, "modified", r.ord, r.value) for r, _ in modified]
    return pd.DataFrame(rows, columns=["file_name", "key", "change", "ord", "value"])


def unclosed(s):
    i = s.find("{{")
    while i >= 0:
        j = s.find("}", i + 2)
        if j < 0 or j + 1 >= len(s) or s[j + 1] != "}":
            return True
        i = s.find("{{", i + 1)
    return False


def orphan(s):
    i = s.find("}}")
    while i >= 0:
        start = s.rfind("}", 0, i)
        between = s[start + 1:i] if start >= 0 else s[:i]
        if "{" not in between:
            return True
        i = s.find("}}", i + 1)
    return False


def clean(t):
    w = work_set(t)
    return w[[not is_blank(v) for v in w.value]]


def batches(rows: pd.DataFrame, by_change: bool) -> pd.DataFrame:
    out = []
    for f, g in rows.groupby("file_name"):
        keyf = (lambda r: (0 if r.change == "added" else 1, r.ord)) if by_change else (lambda r: r.ord)
        for n, r in enumerate(sorted(g.itertuples(index=False), key=keyf)):
            out.append({**r._asdict(), "batch_id": n // 25})
    return pd.DataFrame(out, columns=list(rows.columns) + ["batch_id"])


def tokens(s):
    return TOKEN.findall(s)


def latest_replies(t):
    best = {}
    for r in t["reply_log"].itertuples(index=False):
        cur = best.get(r.request_id)
        if cur is None or r.received_at > cur.received_at:
            best[r.request_id] = r
    return best


def reply_obj(text):
    if text is None:
        return None
    a, b = text.find("{"), text.rfind("}")
    if a < 0 or b < a:
        return None
    return parse(text[a:b + 1])


def candidates(t):
    best = {}
    for r in latest_replies(t).values():
        obj = reply_obj(r.reply_text)
        if obj is None:
            continue
        for lang in r.langs:
            block = obj.get(lang)
            if not isinstance(block, dict):
                continue
            for k in r.requested_keys:
                v = block.get(k)
                if isinstance(v, str):
                    key = (lang, r.file_name, k)
                    if key not in best or r.received_at > best[key][1]:
                        best[key] = (v, r.received_at, r.request_id)
    return {k: (v[0], v[2]) for k, v in best.items()}


def expected_pairs(t):
    return {(lang, r.file_name) for r in latest_replies(t).values() for lang in r.langs}


def labels(t):
    loc = {r.lang: r for r in t["locales"].itertuples(index=False)}
    langs = set(t["target_entries"].lang) | set(loc)
    out = {}
    for lang in langs:
        r = loc.get(lang)
        name = r.display_name if r is not None and r.display_name is not None else lang
        nl = bool(r.non_latin) if r is not None and r.non_latin is not None and not pd.isna(r.non_latin) else False
        out[lang] = (name, nl)
    return out


def untranslated(src, dst):
    return dst == src and len(src) > 8 and all(0x20 <= ord(c) <= 0x7E for c in src)


def missing(src, dst):
    found = set(tokens(dst))
    return [x for x in tokens(src) if x not in found]


def validation(t):
    curr = flatten_current(t)
    strings = {(r.file_name, r.key): r.value for r in curr.itertuples(index=False) if r.kind == "string"}
    cand = candidates(t)
    lab = labels(t)
    produced = {(lang, f) for (lang, f, _) in cand}
    exp = expected_pairs(t)
    no_out = exp - produced
    req = set()
    for r in latest_replies(t).values():
        for lang in r.langs:
            for k in r.requested_keys:
                req.add((lang, r.file_name, k))
    lost = {x for x in req if (x[0], x[1]) in produced and x not in cand}
    lost_tok = {}
    untr = set()
    for (lang, f, k), (v, _) in cand.items():
        s = strings.get((f, k))
        if s is None:
            continue
        m = missing(s, v)
        if m:
            lost_tok[(lang, f, k)] = m
        if lab.get(lang, (lang, False))[1] and untranslated(s, v):
            untr.add((lang, f, k))
    status = {}
    for pair in exp:
        issues = (1 if pair in no_out else 0) + sum(1 for x in lost if x[:2] == pair) + \
            sum(1 for x in lost_tok if x[:2] == pair)
        warns = sum(1 for x in untr if x[:2] == pair)
        status[pair] = ("fail" if issues else "warn" if warns else "pass", issues, warns)
    return no_out, lost, lost_tok, untr, status


def targets_distinct(t):
    return t["target_entries"].drop(columns=["updated_at"]).drop_duplicates(
        subset=["lang", "file_name", "key"])


def source_history(t):
    files = defaultdict(dict)
    for r in t["catalog_revisions"].itertuples(index=False):
        obj = parse(r.body)
        if obj is not None:
            files[r.file_name][r.version, r.rev_id] = ({".".join(map(esc, p)): v for p, kind, v in leaves(obj) if kind == "string"}, r.committed_at)
    out = []
    for f, found in files.items():
        steps = [(v, *found[v, i]) for v, i in sorted(found)]
        for n, (version, texts, at) in enumerate(steps):
            for key, value in texts.items():
                if n and steps[n - 1][1].get(key) == value:
                    continue
                end = next((s for s in steps[n:] if s[1].get(key) != value), None)
                ended = None if end is None else "changed" if key in end[1] else "removed"
                out.append((f, key, value, version, at, end and end[0], end and end[2], ended))
    return out


def edited_targets(t, deletions: bool, upserts: bool):
    """Rows (lang, file, path, kind, value) after the source's deletions and the replies' upserts."""
    catalogs = defaultdict(dict)
    for r in targets_distinct(t).itertuples(index=False):
        catalogs[r.lang, r.file_name][tuple(r.path)] = (r.kind, r.value)
    if deletions:
        for p in changes(t)[4]:
            gone = tuple(p.path)
            for (_, f), rows in catalogs.items():
                under = [x for x in rows if x[: len(gone)] == gone] if f == p.file_name else []
                for x in under:
                    del rows[x]
                parent = gone[:-1]
                if under and parent and not any(x[: len(parent)] == parent for x in rows):
                    rows[parent] = ("empty_object", "{}")
    if upserts:
        for (lang, f, key), (value, _) in candidates(t).items():
            path = tuple(name.replace("\0", "\\").replace("\1", ".") for name in key.replace("\\\\", "\0").replace("\\.", "\1").split("."))
            rows = catalogs[lang, f]
            for x in [x for x in rows if x == path[: len(x)] or path == x[: len(path)]]:
                del rows[x]
            rows[path] = ("string", value)
    return [(lang, f, path, *leaf) for (lang, f), rows in catalogs.items() for path, leaf in rows.items()]
