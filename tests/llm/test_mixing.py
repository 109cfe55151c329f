import numpy as np
from pyspark.sql import functions as F

from catalogflow.llm import mixing
from tests.conftest import data_dir

def margins():
    return {"source": F.col("source"), "lang": F.col("lang")}


def test_expected_tokens_meet_all_targets(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rates = mixing.sampling_rates(docs, {**margins(), "topic": mixing.text_topic(F.col("text"))}).toPandas()
    assert rates.probability.between(0, 1).all() and rates.probability.max() == 1
    rates["drawn"] = rates.tokens * rates.probability
    for margin in ("source", "lang", "topic"):
        target = rates.groupby(margin).tokens.sum() ** mixing.FLATTEN
        got = rates.groupby(margin).drawn.sum()
        assert np.allclose(got / got.sum(), target / target.sum(), rtol=0.01)


def test_given_targets_match_plain_raking(spark):
    cells = spark.createDataFrame([("a", "x", 30), ("a", "y", 10), ("b", "x", 20), ("b", "y", 40)], "source string, lang string, tokens long")
    goals = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 0.2), ("y", 0.8)], "lang string, share double"),
    }
    got = {(r.source, r.lang): r.weight for r in mixing.rake(cells, goals, 1e-9).collect()}
    table = np.array([[30.0, 10], [20, 40]])
    for _ in range(200):
        table *= (np.array([0.5, 0.5]) / table.sum(axis=1))[:, None]
        table *= np.array([0.2, 0.8]) / table.sum(axis=0)
    assert np.allclose([got["a", "x"], got["a", "y"], got["b", "x"], got["b", "y"]], table.ravel(), atol=1e-6)


def test_odd_rows(spark):
    kind = "doc_id long, text string, lang string, source string, draw int, weight int"
    docs = spark.createDataFrame([(1, None, None, None, 1, 2), (2, "", "en", "s", 1, 2), (3, "a b", None, "s", 1, 2), (3, "a b", None, "s", 1, 2), (None, "c " * 200_000, "en", None, 1, 2)], kind)
    kept = mixing.sample_to_targets(docs, margins())
    assert kept.columns == docs.columns
    repeated = kept.where("doc_id = 3").count()
    assert repeated in (0, 2)
    assert mixing.sample_to_targets(docs.where("false"), margins()).count() == 0
    draws = mixing.with_draws(docs, margins())
    assert draws.count() == 5 and {r.draw for r in draws.collect()} == {1}
    assert sorted(r.doc_id or 0 for r in draws.where("_draw.sampled").collect()) == sorted(r.doc_id or 0 for r in kept.collect())


def test_draws_follow_the_probabilities(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.when(F.col("id") % 4 == 0, "s").otherwise("t").alias("source"), F.lit("en").alias("lang"))
    found = mixing.with_draws(docs, margins()).groupBy("draw.probability").agg(F.avg(F.col("draw.sampled").cast("int")).alias("rate")).collect()
    assert all(abs(r.rate - r.probability) < 0.02 for r in found)


def test_values_without_a_target_are_never_drawn(spark, caplog):
    rows = [(i, "a b", "stu"[i % 3], "xy"[i % 3 == 0]) for i in range(90)] + [(99, "", "s", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    goals = {"source": spark.createDataFrame([("s", 0.8), ("t", 0.2)], "source string, share double")}
    rates = {(r.source, r.tokens): r.probability for r in mixing.sampling_rates(docs, {"source": F.col("source")}, targets=goals).collect()}
    assert rates == {("s", 60): 1.0, ("t", 60): 0.25, ("u", 60): 0.0} and not caplog.records
    unmet = goals | {"lang": spark.createDataFrame([("x", 0.9), ("y", 0.1)], "lang string, share double")}  # y is all of s
    mixing.sampling_rates(docs, {"source": F.col("source"), "lang": F.col("lang")}, targets=unmet)
    assert "not met" in caplog.text


def test_scarce_documents_gain_and_the_corpus_keeps_its_size(spark):
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.when(F.col("id") % 20 == 0, "s").otherwise("t").alias("source"), F.lit("en").alias("lang"))
    mixed = mixing.repeat_to_targets(docs, margins())
    assert mixed.columns == docs.columns
    found = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sum(found.values()) - 10_000) < 300
    assert found["s"] > 2 * 500  # a twentieth of the documents
