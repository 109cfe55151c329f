"""Text quality from a chain of lines, each labelled good or bad.

A linear-chain conditional random field scores every line by its own features
and those of the lines before and after it, and couples the labels of lines that
touch. Forward and backward passes give each line's probability of being good.
Their mean, weighted by line length, is calibrated to the quality of the text.

Only whole texts have labels. Lines of bad texts start out as bad, and those that
look like lines of good texts are then relabelled before the chain is fitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogflow.llm.rows import free_name, slices
from catalogflow.llm.toxicity import fit_logistic

EXAMPLES = 2_500  # of each label at most; the model is fitted on these rows
RELABELLINGS = 3
CLASSES = {
    "capitals": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "signs": bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?"),
    "marks": b".,;:'\"-()?",
}
FEATURES = len(CLASSES) + 5


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that isn't blank, and the lines' lengths.

    Shares of kinds of signs, of words that recur in the line, of very long
    words, and whether the line itself occurred before in the text.
    """
    rows, sizes, seen = [], [], set()
    for line in text.encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n = len(line)
        shares = [(n - len(line.translate(None, signs))) / n for signs in CLASSES.values()]
        distinct = len(set(words))
        rows.append([1.0, *shares, 1 - distinct / len(words), log(len(words) / distinct), float(line in seen), min(n / len(words), 40) / 10])
        sizes.append(n)
        seen.add(line)
    return np.array(rows).reshape(-1, FEATURES), np.array(sizes, float)


def with_neighbours(x: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it."""
    edge = np.zeros((1, x.shape[1]))
    return np.hstack([x, np.vstack([edge, x[:-1]]), np.vstack([x[1:], edge])]) if len(x) else np.zeros((0, 3 * x.shape[1]))


def marginals(unary: np.ndarray, coupling: float) -> np.ndarray:
    """Each label's probability of being 1 in a chain, by a forward and a backward pass.

    ``unary`` are log odds of the lines alone; ``coupling`` is what two
    neighbouring labels add when both are 1.
    """
    def messages(values: list[float]) -> list[float]:
        out, m = [], 0.0
        for u in values:
            out.append(m)
            x = max(-500.0, min(500.0, u + m))
            m = log(1 + exp(x + coupling)) - log(1 + exp(x))
        return out

    values = unary.tolist()
    total = unary + messages(values) + messages(values[::-1])[::-1] if values else unary
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


@dataclass
class QualityModel:
    """Weights of line features, the coupling of labels, and the calibration."""

    scale: np.ndarray
    weights: np.ndarray
    coupling: float
    beta: np.ndarray

    def lines(self, x: np.ndarray) -> np.ndarray:
        return marginals(with_neighbours(x / self.scale) @ self.weights, self.coupling)

    def evidence(self, x: np.ndarray, sizes: np.ndarray) -> list[float]:
        """The length-weighted mean of the lines; a text without lines has none."""
        if not len(x):
            return [1.0, 0.0, 1.0]
        mean = float(self.lines(x) @ sizes / sizes.sum())
        return [1.0, log((mean + 1e-3) / (1 - mean + 1e-3)), 0.0]

    def score(self, text: str) -> float:
        return 1 / (1 + exp(-float(np.dot(self.beta, self.evidence(*line_features(text))))))


def fit_model(texts: list[str], labels: np.ndarray, weight: np.ndarray) -> QualityModel:
    """Fit the chain by pseudo-likelihood, then calibrate it on whole texts."""
    found = [line_features(t) for t in texts]
    every = np.vstack([x for x, _ in found] or [np.zeros((0, FEATURES))])
    model = QualityModel(np.maximum(every.std(axis=0), 0.05) if len(every) else np.ones(FEATURES), np.zeros(3 * FEATURES), 0.0, np.zeros(3))
    if not len(every) or len(set(labels.tolist())) < 2:
        return model
    x = np.vstack([with_neighbours(x / model.scale) for x, _ in found])
    of = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
    good = labels[of] == 1
    ends = np.flatnonzero(np.diff(of, prepend=-1))
    lines = good.copy()
    for _ in range(RELABELLINGS):
        odds = x @ fit_logistic(x, lines, 1 / np.bincount(of)[of], ridge=1.0)
        worst = odds == np.repeat(np.minimum.reduceat(odds, ends), np.diff([*ends, len(of)]))
        lines = good | (odds > 0) & ~worst
    same = of[1:] == of[:-1]
    beside = np.concatenate([[0], lines[:-1] * same]) + np.concatenate([lines[1:] * same, [0]])
    fitted = fit_logistic(np.column_stack([x, beside]), lines, np.ones(len(x)), ridge=1.0)
    model.weights, model.coupling = fitted[:-1], float(fitted[-1])
    model.beta = fit_logistic(np.array([model.evidence(*f) for f in found]), labels, weight)
    return model


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", examples: int = EXAMPLES) -> QualityModel:
    """Learn from at most ``examples`` labelled texts of each label, those of smallest id hash."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(examples) for v in (0, 1)]
    # at most 2 * examples short rows are broadcast
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(picked[0].union(picked[1])), "id").collect()
    rows.sort(key=lambda r: (str(r.id), r.text, r.label))
    y = np.array([r.label for r in rows], np.int64)
    return fit_model([r.text for r in rows], y, np.array([totals[v] / (y == v).sum() for v in y]))


def _scored(batches: Iterable[pa.RecordBatch], model: QualityModel, text: str, score: str) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, text):
        yield part.append_column(score, pa.array([model.score(t or "") for t in part.column(text).to_pylist()], pa.float64()))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1.

    Every row gets a score. Texts without a line that holds words, null ones
    included, share the score that such texts have among the examples. Where ``docs``
    has a column ``score_col``, :func:`free_name` says what the new one is called.
    """
    score_col = free_name(docs, score_col)
    return docs.mapInArrow(partial(_scored, model=model, text=text_col, score=score_col), StructType(list(docs.schema.fields)).add(score_col, "double"))
