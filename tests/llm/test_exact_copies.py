import hashlib
from collections import defaultdict

from catalogflow.llm.exact_copies import drop_exact_copies, exact_copies
from tests.conftest import data_dir


def brute(pairs):
    groups = defaultdict(list)
    for i, text in pairs:
        groups[text or ""].append(i)
    out = []
    for i, text in pairs:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def found(docs):
    return sorted((tuple(r) for r in exact_copies(docs).drop("row_key").collect()), key=str)


def test_odd_rows(rows):
    pairs = [(1, "a"), (2, "a"), (3, "a "), (4, None), (5, ""), (5, ""), (None, "a"), (None, "only"), (7, "x" * 300_000), (8, "x" * 300_000), (9, "é"), (10, "é")]
    assert found(rows(*pairs)) == brute(pairs)


def test_empty_table(rows):
    assert found(rows((1, "a")).where("false")) == []


def test_tables(spark):
    for name in ("odd", "sf0.01"):
        docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet").repartition(37)
        assert found(docs) == brute([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_dropping_leaves_each_text_once(rows):
    docs = rows((1, "a"), (2, "a"), (2, "a"), (3, "b"), (None, "b"), (4, None), (5, ""))
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, "a"), (3, "b"), (5, "")]
