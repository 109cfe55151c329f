import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from catalogflow.llm import toxicity as tox
from tests.conftest import data_dir


def test_nearest_equals_a_full_scan():
    pick = np.random.default_rng(4)
    texts = [" ".join(f"w{min(n, 299)}" for n in pick.zipf(1.3, pick.integers(0, 12)).tolist()) for _ in range(700)]
    numbers = tox.number_terms(texts)
    weights, found = pick.uniform(1, 9, len(numbers)), tox.count_terms(texts, tox.Words(numbers))
    index = tox.ExampleIndex.build(weights, list(range(len(texts))), pick.integers(0, 2, len(texts)), found)
    assert 0 < len(index.most) < len(numbers)
    dense = np.zeros((len(texts), len(numbers)))
    for row, text in zip(dense, texts):
        for term, n in Counter(t for w in text.split() for t in tox.word_terms(w)).items():
            row[numbers[term]] = (1 + np.log(n)) * weights[numbers[term]]
    dense /= np.maximum(np.linalg.norm(dense, axis=1), 1e-9)[:, None]
    for i, near in enumerate(index.nearest(found.part(0, 200), k=7)):
        cosines = np.sort(dense @ dense[i])[::-1]
        assert np.allclose([c for c, _ in near], cosines[cosines > 1e-9][:7], atol=1e-5)
        assert np.allclose([c for c, _ in near], [dense[index.ids[e]] @ dense[i] for _, e in near], atol=1e-5)


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = tox.held_out("doc_id", 5, 0)
    model = tox.fit(docs, labels.where(~out), "toxic")
    scored = tox.score_toxicity(docs.where(out), model).join(labels, "doc_id").select("toxic", "score").collect()
    hits = [(r.toxic == 1) == (r.score >= 0.5) for r in scored]
    found = [r.score >= 0.5 for r in scored if r.toxic == 1]
    assert np.mean(hits) > 0.97 and np.mean(found) > 0.85


@pytest.fixture
def model(rows, spark):
    """Made-up examples in which one word marks the toxic ones."""
    docs = rows(*[(i, f"word{i} common " + "grumble" * (i % 3 == 0)) for i in range(60)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    return tox.fit(docs, labels, "toxic")


def test_odd_rows(rows, model):
    docs = rows((1, None), (2, ""), (3, "Grumble"), (3, "Grumble"), (None, "x " * 200_000 + "grumble"), (4, "nothing of it"))
    scored = tox.score_toxicity(docs, model, score_col="points", evidence_col="near").collect()
    assert len(scored) == 6 and all(0 <= r.points <= 1 for r in scored)
    assert all((r.points >= 0.5) == ("rumble" in (r.text or "")) for r in scored)
    assert all(r.near[0].label == 1 for r in scored if r.points >= 0.5)
    kept = tox.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 3
    assert tox.drop_toxic(docs.where("false"), model).count() == 0


def test_a_copy_of_an_example_is_judged_like_it(rows, spark):
    """Made-up examples whose words are too rare to mark toxic writing in general."""
    texts = [f"rare{i}a rare{i}b rare{i}c common {'grumble' * (i % 3 == 0 and i > 0)}" for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    model = tox.fit(rows(*enumerate(texts)), labels, "toxic")
    toxic, clean = tox.score_toxicity(rows((100, texts[0]), (101, texts[1])), model, evidence_col="near").orderBy("doc_id").collect()
    assert (toxic.near[0].example, clean.near[0].example) == ("0", "1")
    assert min(toxic.near[0].cosine, clean.near[0].cosine) > 0.999
    assert toxic.score >= 0.5 > clean.score


def test_without_examples_nothing_is_toxic_for_sure(rows, spark):
    model = tox.fit(rows((1, "a")), spark.createDataFrame([], "doc_id long, toxic int"), "toxic")
    assert tox.score_toxicity(rows((1, "a")), model).first().score == 0.5
    scored = tox.score_toxicity(rows((1, "a")).withColumnRenamed("run", "score"), model).first()
    assert (scored.score, scored._score) == (None, 0.5)


def test_memory_for_counting_terms_does_not_grow_with_the_batch():
    words = ["alpha", "beta", "gamma", "delta"]
    batch = pa.record_batch({"text": [" ".join(words * 40)] * 16_000})
    tracemalloc.start()
    try:
        found = [*tox._frequencies([batch], SimpleNamespace(value=tox.number_terms(words)))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(found[0].column("n").to_pylist()) == {16_000}
    assert peak < 2 * batch.nbytes


def test_words_and_their_terms():
    texts = ["".join(map(chr, range(256))), "Straße, ÉTÉ_2 µm ½ x²", "“Łódź” İstanbul ΣΑΣ", "ab abcd abcdefg ABCDEFGH abcdzz", "lone \ud800 half", ""]
    for text in texts:
        assert tox.words_of(text) == tox.WORD.findall(text.lower())
    numbers = tox.number_terms(texts[1:4])
    known = tox.Words(numbers)
    for word in ["ab", "abc", "abcd", "abcde", "abcdefg", "abcdefgx", "abcx", "été_2", "zzzzzz"]:
        at = len(known.terms)
        known[word]
        assert sorted(known.terms[at:]) == sorted(numbers[t] for t in tox.word_terms(word) if t in numbers)
        assert known.sizes[-1] == len(known.terms) - at


def test_a_worker_keeps_the_words_of_earlier_tasks():
    words = tox.Words(tox.number_terms(["alpha beta"]))
    batch = pa.record_batch({"text": ["alpha gamma", "beta"]})
    first, second = ([*tox._frequencies([batch], SimpleNamespace(value=words))][0].to_pydict() for _ in range(2))
    assert first == second and first["n"][-1] == 2
    assert set(words) == {"alpha", "beta", "gamma"}
