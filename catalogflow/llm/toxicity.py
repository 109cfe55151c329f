"""Toxicity by the nearest labelled examples.

Every text is a TF-IDF vector over all terms that the examples hold, with
document frequencies counted over the whole corpus, and its nearest examples by
cosine vote. Near copies of an example outvote mere resemblance. Terms are words
and beginnings of words, as languages that inflect share only those. Those that
toxic examples hold much more often weigh more, so that a few such words in a
long text aren't lost among its common ones.

The examples lie in an inverted index in blocks. Rare terms have short lists of
examples, which are added up in full. For each frequent term a block keeps the
largest weight in it, which bounds the cosine of all its examples, so that blocks
are visited from the highest bound down and the search ends, with exact results,
when no block left can better the examples found.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from catalogflow.llm.rows import free_name, slices

EXAMPLES = 1_500  # of each label at most; the classifier is fitted on these rows
PREFIXES = (4, 5, 6)
SUPPORT = 5  # toxic examples that must hold a telling term
LIFT = 8.0  # times as frequent in toxic examples as in others
TELLING = 3.0  # what a telling term weighs, where others weigh 1
NEIGHBOURS = 15
BLOCK = 64
FREQUENT = 1 / 16  # share of examples from which on a term is kept in blocks
KEPT_WORDS = 400_000  # whose terms a task keeps; then it starts afresh
TEXTS = 256  # compared with the examples at once
PART_BYTES = 1 << 20  # of text whose terms are counted at once, which takes many times as much memory
EVIDENCE = ArrayType(StructType().add("example", "string").add("cosine", "double").add("label", "integer"))
WORD = re.compile(r"\w+")
# The first 256 characters: those of words in lower case, all others a space.
LATIN = bytes(ord(chr(i).lower()) if WORD.match(chr(i)) else 32 for i in range(256))


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; texts of Latin-1 characters alone are split much faster."""
    try:
        return text.encode("latin-1").translate(LATIN).decode("latin-1").split()
    except UnicodeEncodeError:
        return WORD.findall(text.lower())


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, marked with an asterisk."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def number_terms(texts: Iterable[str]) -> dict[str, int]:
    """All terms of the texts, numbered as they first occur."""
    words = dict.fromkeys(chain.from_iterable(map(words_of, texts)))
    return {t: i for i, t in enumerate(dict.fromkeys(chain.from_iterable(map(word_terms, words))))}


class Words(dict):
    """Numbers words as they come, and keeps the numbered terms of each.

    ``terms`` holds those of all words one after the other, ``sizes`` how many each has.
    """

    def __init__(self, numbers: dict[str, int]) -> None:
        self.numbers = numbers
        self.beginnings: dict[str, array] = {}  # terms of the longest beginning, which many words share
        self.terms, self.sizes = array("q"), array("q")

    def __missing__(self, word: str) -> int:
        start = word[: PREFIXES[-1]]
        known = self.beginnings.get(start)
        if known is None:
            known = self.beginnings[start] = array("q", [n for t in word_terms(start)[1:] if (n := self.numbers.get(t)) is not None])
        self.terms.extend(known)
        size = len(known)
        # a word of the examples comes with all its beginnings
        if (size or len(word) < PREFIXES[0]) and (own := self.numbers.get(word)) is not None:
            self.terms.append(own)
            size += 1
        self.sizes.append(size)
        self[word] = number = len(self)
        return number

    def forget(self) -> None:
        """Start afresh once there are very many."""
        if len(self) > KEPT_WORDS:
            self.clear()
            self.beginnings.clear()
            self.terms, self.sizes = array("q"), array("q")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class TermCounts:
    """How often each of ``size`` texts holds each term, by text and term."""

    size: int
    of: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def part(self, start: int, end: int) -> TermCounts:
        a, b = np.searchsorted(self.of, [start, end])
        return TermCounts(end - start, self.of[a:b] - start, self.terms[a:b], self.counts[a:b])

    @classmethod
    def joined(cls, parts: list[TermCounts]) -> TermCounts:
        before = np.cumsum([0, *(p.size for p in parts)]).tolist()
        none = np.zeros(0, np.int32)
        of = np.concatenate([none, *(p.of + np.int32(n) for p, n in zip(parts, before))])
        return cls(before[-1], of, np.concatenate([none, *(p.terms for p in parts)]), np.concatenate([none.astype(np.float32), *(p.counts for p in parts)]))

    def parts(self) -> Iterator[TermCounts]:
        return (self.part(at, min(at + TEXTS, self.size)) for at in range(0, self.size, TEXTS))


def count_terms(texts: list[str], known: Words) -> TermCounts:
    """Count the numbered terms, looking at each word once."""
    known.forget()
    words = [words_of(t) for t in texts]
    own = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64)
    sizes, flat = np.array(known.sizes), np.array(known.terms)
    of = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    pairs, n = np.unique(of * len(known) + own, return_counts=True)
    of, word = np.divmod(pairs, max(1, len(known)))
    every = max(1, len(known.numbers))
    keys = np.repeat(of, sizes[word]) * every + flat[_ranges((np.cumsum(sizes) - sizes)[word], sizes[word])]
    keys, at = np.unique(keys, return_inverse=True)
    of, terms = np.divmod(keys, every)
    return TermCounts(len(texts), of.astype(np.int32), terms.astype(np.int32), np.bincount(at, np.repeat(n, sizes[word]), len(keys)).astype(np.float32))


def telling_terms(found: TermCounts, toxic: np.ndarray, terms: int) -> np.ndarray:
    """Which terms are much more frequent in toxic examples."""
    clean, bad = (np.bincount(found.terms[toxic[found.of] == v], minlength=terms) for v in (0, 1))
    n = [max(1, int((toxic == v).sum())) for v in (0, 1)]
    return (bad >= SUPPORT) & ((bad + 0.5) / n[1] >= LIFT * (clean + 0.5) / n[0])


@dataclass
class ExampleIndex:
    """Examples in blocks, with the largest weight of each frequent term in each block.

    ``column`` is a frequent term's place in the blocks and -1 for others, whose
    examples and weights are listed in ``holders`` and ``values`` from ``starts`` on.
    """

    weights: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    column: np.ndarray
    blocks: np.ndarray
    most: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    values: np.ndarray

    @staticmethod
    def vectors(weights: np.ndarray, found: TermCounts) -> np.ndarray:
        """Weights of the counted terms; those of a text have length one."""
        w = (1 + np.log(found.counts)) * weights[found.terms]
        return (w / np.sqrt(np.bincount(found.of, w**2, found.size))[found.of]).astype(np.float32)

    @classmethod
    def build(cls, weights: np.ndarray, ids: list, labels: np.ndarray, found: TermCounts) -> ExampleIndex:
        """Index all examples, those of one label with like terms side by side."""
        n, values = len(ids), cls.vectors(weights, found)
        many = -(-n // BLOCK)
        holding = np.bincount(found.terms, minlength=len(weights))
        frequent = np.argsort(-holding, kind="stable")[: int((holding > n * FREQUENT).sum())]
        column = np.full(len(weights), -1, np.int32)
        column[frequent] = np.arange(len(frequent))
        dense = np.zeros((many * BLOCK, len(frequent)), np.float32)
        common = column[found.terms] >= 0
        dense[found.of[common], column[found.terms[common]]] = values[common]
        order = np.lexsort([*(dense[:n, :64] > 0).T[::-1], labels])
        dense[:n] = dense[order]
        blocks = np.ascontiguousarray(dense.reshape(many, BLOCK, len(frequent)).transpose(0, 2, 1))
        place = np.empty(n, np.intp)
        place[order] = np.arange(n)
        terms, of, values = found.terms[~common], found.of[~common], values[~common]
        by_term = np.argsort(terms, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(weights)))])
        named = np.empty(n, object)
        named[:] = ids
        return cls(weights, named[order], labels[order], column, blocks, blocks.max(axis=2).T.copy(), starts, place[of[by_term]], values[by_term])

    def nearest(self, found: TermCounts, k: int = NEIGHBOURS, but: np.ndarray | None = None) -> list[list[tuple[float, int]]]:
        """For each text the k examples of highest cosine above zero; of equals, the first ones.

        ``but`` names an id for each text that is no neighbour of it.
        """
        n, many = found.size, len(self.blocks)
        if not n or not many:
            return [[] for _ in range(n)]
        w, column = self.vectors(self.weights, found), self.column[found.terms]
        rare = np.empty((n, many * BLOCK), np.float32)
        first, sizes = self.starts[found.terms], self.starts[found.terms + 1] - self.starts[found.terms]
        ends = np.searchsorted(found.of, np.arange(n + 1)).tolist()
        for i, (a, b) in enumerate(zip(ends, ends[1:])):  # one by one, as the lists of a long text take much memory
            at = _ranges(first[a:b], sizes[a:b])
            rare[i] = np.bincount(self.holders.take(at), np.repeat(w[a:b], sizes[a:b]) * self.values.take(at), many * BLOCK)
        rare = rare.reshape(n, many, BLOCK)
        query = np.zeros((n, len(self.most)), np.float32)
        query[found.of[column >= 0], column[column >= 0]] = w[column >= 0]
        bounds = query @ self.most + rare.max(axis=2)
        ranks = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
        barred = np.zeros((n, many * BLOCK), bool)
        if but is not None:
            barred[:, : len(self.ids)] = self.ids[None, :] == but[:, None]
        cosines = np.zeros((n, many * BLOCK), np.float32)
        least, start, end = np.zeros(n, np.float32), 0, 8
        k = min(k, many * BLOCK)
        while start < many:
            open_ = (ranks >= start) & (ranks < end) & (bounds > 0) & (bounds >= least[:, None] - 1e-5)
            if not open_.any():
                break
            for b in np.flatnonzero(open_.any(axis=0)).tolist():
                texts = np.flatnonzero(open_[:, b])
                cosines[texts, b * BLOCK : (b + 1) * BLOCK] = query[texts] @ self.blocks[b] + rare[texts, b]
            cosines[barred] = 0
            least = np.partition(cosines, -k, axis=1)[:, -k]
            start, end = end, 8 * end
        rows, examples = np.nonzero((cosines > 0) & (cosines >= least[:, None]))
        near: list[list[tuple[float, int]]] = [[] for _ in range(n)]
        for r, i, c in zip(rows.tolist(), examples.tolist(), cosines[rows, examples].tolist()):
            near[r].append((c, i))
        return [sorted(x, key=lambda e: (-e[0], e[1]))[:k] for x in near]


def _evidence(index: ExampleIndex, found: TermCounts, near: list[list[tuple[float, int]]]) -> np.ndarray:
    """What each text's vote says, and how much there is to vote on."""
    votes = []
    for own in near:
        voices = [(c / (1.01 - min(c, 1.0)), index.labels[i]) for c, i in own]
        votes.append(sum(v * label for v, label in voices) / sum(v for v, _ in voices) if own else 0.0)
    sizes = np.log1p(np.bincount(found.of, found.counts, found.size))
    return np.column_stack([np.ones(len(near)), votes, votes * sizes, [float(bool(x)) for x in near]])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - ridge * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


@dataclass
class ToxicityModel:
    """Numbered terms, indexed examples and the calibration of their votes."""

    numbers: dict[str, int]
    index: ExampleIndex
    beta: np.ndarray

    @cached_property
    def words(self) -> Words:
        return Words(self.numbers)

    def score(self, texts: list[str]) -> Iterator[tuple[float, list[tuple[float, int]]]]:
        """Each text's score and nearest examples."""
        for found in count_terms(texts, self.words).parts():
            near = self.index.nearest(found)
            yield from zip((1 / (1 + np.exp(-_evidence(self.index, found, near) @ self.beta))).tolist(), near)


def _frequencies(batches: Iterable[pa.RecordBatch], numbers: Broadcast) -> Iterator[pa.RecordBatch]:
    """How many texts of this task hold each term; term -1 counts the texts.

    ``numbers`` are those of the terms, or ``Words`` that keep them from task to task.
    """
    words = numbers.value if isinstance(numbers.value, Words) else Words(numbers.value)
    held, texts = np.zeros(len(words.numbers), np.int64), 0
    for part in slices(batches, "text", PART_BYTES):
        held += np.bincount(count_terms(part.column("text").to_pylist(), words).terms, minlength=len(held))
        texts += part.num_rows
    terms = np.flatnonzero(held)
    yield pa.record_batch([pa.array(np.append(terms, -1)), pa.array(np.append(held[terms], texts))], ["term", "n"])


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from at most ``examples`` labelled texts of each label.

    The rows are those of smallest id hash, so that a second fit picks the same.
    Only their ids, texts and labels reach the driver; document frequencies are
    counted over all of ``docs``.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(examples) for v in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # at most 2 * examples short rows are broadcast
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "id").collect()
    rows.sort(key=lambda r: (str(r.id), r.text, r.label))
    toxic = np.array([r.label for r in rows], np.int64)
    numbers = number_terms(r.text for r in rows)
    words = Words(numbers)
    found = TermCounts.joined([count_terms([r.text for r in rows[at : at + TEXTS]], words) for at in range(0, len(rows), TEXTS)])
    shared = docs.sparkSession.sparkContext.broadcast(Words(numbers))
    held = texts.select("text").mapInArrow(partial(_frequencies, numbers=shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(numbers) + 1)  # the last one, -1, counts all texts
    frequency[held["term"].to_numpy()] = held["n"].to_numpy()
    weights = (np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 1) * np.where(telling_terms(found, toxic, len(numbers)), TELLING, 1.0)
    ids = [r.id for r in rows]
    index = ExampleIndex.build(weights, ids, toxic, found)
    own = np.empty(len(ids), object)
    own[:] = ids
    x = [_evidence(index, part, index.nearest(part, but=own[i * TEXTS : (i + 1) * TEXTS])) for i, part in enumerate(found.parts())]
    weight = np.array([totals[v] / max(1, (toxic == v).sum()) for v in toxic])
    beta = fit_logistic(np.vstack(x), toxic, weight) if len(rows) else np.zeros(4)
    return ToxicityModel(numbers, index, beta)


def _scored(batches: Iterable[pa.RecordBatch], shared: Broadcast, text: str, score: str, evidence: str | None) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for part in slices(batches, text, PART_BYTES):
        found = [*model.score([t or "" for t in part.column(text).to_pylist()])]
        part = part.append_column(score, pa.array([s for s, _ in found], pa.float64()))
        if evidence:
            near = [[{"example": str(model.index.ids[i]), "cosine": c, "label": int(model.index.labels[i])} for c, i in n] for _, n in found]
            part = part.append_column(evidence, pa.array(near, pa.list_(pa.struct([("example", pa.string()), ("cosine", pa.float64()), ("label", pa.int32())]))))
        yield part


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score", evidence_col: str | None = None) -> DataFrame:
    """``docs`` with a score from 0 to 1 and, if named, the examples behind it.

    Every row gets a score. Null and empty texts, and those that share no term
    with any example, get the calibrated score of no evidence. Where ``docs`` has a
    column of the same name, :func:`free_name` says what a new one is called.
    """
    score_col = free_name(docs, score_col)
    evidence_col = evidence_col and free_name(docs, evidence_col)
    schema = StructType(list(docs.schema.fields)).add(score_col, "double")
    if evidence_col:
        schema = schema.add(evidence_col, EVIDENCE)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_scored, shared=shared, text=text_col, score=score_col, evidence=evidence_col), schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, text_col, score).where(F.col(score) < threshold).drop(score)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is kept from learning, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))
