"""Filter masks and reports against plain loops, on invented texts."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from catalogflow.llm import filter_audit as audit
from catalogflow.llm.filter_audit import TextTrie

LONG = " ".join(f"w{i}" for i in range(120))
PAIRS = [
    (5, LONG), (2, LONG), (2, LONG), (9, LONG), (3, "ABC def"), (4, "abc def"), (1, "abc def"), (6, None), (7, ""), (8, " \t\n"), (None, LONG), (None, ""),
    (10, "a " * 150), (11, LONG + " #"), (12, LONG + "É"), (13, "x" * 300_000), (14, "x" * 300_000 + "y"), (15, "x" * 300_000), (16, "word\x0bword word"), (17, LONG.upper()),
]


def brute_mask(pairs, own, text):
    text = text or ""
    words = text.encode().split()
    copy = own is not None and any((t or "") == text and i is not None and i < own for i, t in pairs)
    fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), any(c in "#$%&*|" for c in text), copy]
    return sum(1 << n for n, f in enumerate(fails) if f)


def test_trie_keeps_the_smallest_id_of_whole_texts():
    random.seed(3)
    texts = [bytes(random.choices(b"ab", k=random.randrange(9))) for _ in range(500)]
    trie, least = TextTrie(), {}
    for own, text in random.sample([*enumerate(texts)], len(texts)):
        least[text] = min(own, least.get(text, own))
        assert trie.insert(text, own) == least[text]
    assert all(trie.least(t) == n for t, n in least.items())


def test_masks(rows, monkeypatch):
    expected = sorted(((i, "en", brute_mask(PAIRS, i, t)) for i, t in PAIRS), key=str)
    docs = rows(*PAIRS).repartition(5)
    assert sorted(map(tuple, audit.failure_masks(docs, F.col("lang")).collect()), key=str) == expected
    few = audit.text_prefixes(docs.select(F.coalesce("text", F.lit("")).alias("text")), size=500)
    assert len(few) > 3 and few == sorted(few)
    monkeypatch.setattr(audit, "text_prefixes", lambda texts: few)
    assert sorted(map(tuple, audit.failure_masks(docs, F.col("lang")).collect()), key=str) == expected
    assert audit.failure_masks(docs.where("false"), F.col("lang")).isEmpty()


def test_report_plays_every_order(spark):
    random.seed(5)
    docs = [(i, random.choice(["", "de"]), random.randrange(32)) for i in range(300)]
    marks = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 400, 2)]
    found = audit.order_report(spark.createDataFrame(docs, "id long, part string, mask int"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    good, toxic = ({i for i, *m in marks if m[k] == 1} for k in (0, 1))
    expected, removed_by = {}, {}
    for part in ("", "de"):
        for order in permutations("ABCDE"):
            left = [(i, m) for i, p, m in docs if p == part]
            for step, name in enumerate(order, 1):
                bit = 1 << "ABCDE".index(name)
                out = {i for i, m in left if m & bit}
                failing = [m for _, p, m in docs if p == part and m & bit]
                left = [(i, m) for i, m in left if i not in out]
                expected[part, "".join(order), step] = [len(left), len(out), len(failing) - len(out), failing.count(bit), len(out & good), len(out & toxic)]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(out)
    assert len(found) == len(expected) == 1200
    for r in found:
        values = [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost]
        assert values == expected[r.part, r.filter_order, r.step] and r.shapley == removed_by[r.part, r.filter_order[r.step - 1]]
