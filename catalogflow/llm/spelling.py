"""Words that differ by one letter, and the frequent form that a rare one stands for.

A word becomes a vector of letter counts. One edit changes it by at most two in
all: a replaced letter takes one count down and another up, and an added or lost
letter changes a single count. The near words of a word so lie in a small box
around its vector, and k-d trees find them: a branch is left out as soon as its
box is too far away. Words are only compared with words of their own length and
the next one, and what a search finds is checked letter by letter.

Trees of a bounded sample cut the words of each length into cells. A cell is a
group that one task searches with a tree of its own, so each word also visits the
few cells that its box touches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.llm.rows import slices

WORD = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z alone
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10  # how much more frequent a form must be than its variant
COUNTED = 1_000_000  # different words that a task counts before it hands them on
SAMPLE = 100_000  # words that the cells are fitted on
CELL = 50_000  # words in a cell, more or less
LEAF = 48
DIMS = 32
PAIRS = 4 << 20  # compared at once


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for part in slices(batches, "text"):
        for text in part.column("text").cast(pa.binary()).to_pylist():
            if text:
                counts.update(WORD.findall(text.translate(LOWER).decode()))
        if len(counts) > COUNTED:
            yield pa.record_batch([pa.array(list(counts)), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
    yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word (word, n) occurs in all texts.

    A word is a run of letters from A to Z or U+00C0 to U+00FF, of which only A to
    Z are put in lower case. Null texts have none.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    return texts.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often the letters of each dimension occur; beyond 255 counts are cut.

    Letters may share a dimension, and cut counts are closer than whole ones. Both
    can only bring vectors nearer, so a search by distance misses nothing.
    """
    counts = np.zeros((len(points), DIMS), np.int32)
    rows = np.arange(len(points))
    for column in points.T % DIMS:
        counts[rows, column] += 1
    return np.minimum(counts, 255).astype(np.int16)


class KdTree:
    """A k-d tree over letter counts. Leaves hold the numbers of their points."""

    def __init__(self, vectors: np.ndarray, leaf: float) -> None:
        self.nodes: list[tuple[int, int, int, int]] = []  # dimension, cut, and the nodes below and from the cut on
        self.leaves: list[np.ndarray] = []
        self.root = self._build(vectors, np.arange(len(vectors)), leaf)

    def _build(self, vectors: np.ndarray, own: np.ndarray, leaf: float) -> int:
        """The number of a new node; leaves count down from -1."""
        if len(own) > leaf:
            some = vectors[own[:: 1 + len(own) // 4096]]
            shares = np.array([(some >= cut).mean(axis=0) for cut in (1, 2, 3, 4)])
            cut, dim = np.unravel_index(np.argmin(np.abs(shares - 0.5)), shares.shape)
            high = vectors[own, dim] > cut
            if 0 < high.sum() < len(own):
                below, above = (self._build(vectors, own[side], leaf) for side in (~high, high))
                self.nodes.append((int(dim), int(cut) + 1, below, above))
                return len(self.nodes) - 1
        self.leaves.append(own)
        return -len(self.leaves)

    def visits(self, vectors: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the vectors whose distance to its box is within their reach."""
        far = np.full(DIMS, 1 << 14, np.int16)
        stack = [(self.root, np.arange(len(vectors)), np.zeros(len(vectors), np.int16), -far, far)]
        while stack:
            node, rows, spent, low, high = stack.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -node - 1, rows
                continue
            dim, cut, below, above = self.nodes[node]
            x = vectors[rows, dim]
            rest = spent - np.maximum(0, np.maximum(low[dim] - x, x - high[dim]))
            for child, start, end in ((below, low[dim], cut - 1), (above, cut, high[dim])):
                total = rest + np.maximum(0, np.maximum(start - x, x - end))
                near = total <= reach[rows]
                own_low, own_high = low.copy(), high.copy()
                own_low[dim], own_high[dim] = start, end
                stack.append((child, rows[near], total[near], own_low, own_high))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters of one length differ in exactly one place."""
    return (a != b).sum(axis=1) == 1


def one_added(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the longer rows are the shorter ones with one letter added."""
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= short.shape[1]


def near_pairs(points: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of queries and points that are one edit apart.

    All points have one length, and all queries the same length or one less.
    """
    same = points.shape[1] == queries.shape[1]
    vectors, sought = letter_counts(points), letter_counts(queries)
    # which letters occur an odd number of times changes by at most two as well
    odd, wanted = (np.bitwise_xor.reduce(np.uint64(1) << (x % 64).astype(np.uint64), axis=1) for x in (points, queries))
    tree = KdTree(vectors, LEAF)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for leaf, rows in tree.visits(sought, np.full(len(queries), 1 + same, np.int16)):
        own = tree.leaves[leaf]
        step = max(1, PAIRS // len(own))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            i, j = np.nonzero(np.bitwise_count(wanted[some, None] ^ odd[own]) <= 1 + same)
            i, j = some[i], own[j]
            close = np.abs(sought[i] - vectors[j]).sum(axis=1) <= 1 + same
            i, j = i[close], j[close]
            fits = (one_replaced if same else one_added)(queries[i], points[j])
            found.append((i[fits], j[fits]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _best(words: np.ndarray, near: np.ndarray, counts: np.ndarray) -> pa.Table:
    """For each word: how many near words it has here and the most frequent one."""
    order = np.lexsort((near, -counts, words))
    words, near, counts = words[order], near[order], counts[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(words)))
    return pa.table({"word": pa.array(words[first].tolist(), pa.string()), "near": pa.array(sizes, pa.int64()), "top_n": pa.array(counts[first], pa.int64()), "top": pa.array(near[first].tolist(), pa.string())})


def _searched(cell: pa.Table) -> pa.Table:
    """Near words of one cell: its own words, and visitors of their length and one less."""
    words, n, role = (cell.column(c).to_numpy() for c in ("word", "n", "role"))
    home = np.flatnonzero(role == 0)
    found = []
    if len(home):
        points = letters(words[home].tolist())
        for visitors in (np.flatnonzero(role < 2), np.flatnonzero(role == 2)):
            if len(visitors):
                i, j = near_pairs(points, letters(words[visitors].tolist()))
                found.append((visitors[i], home[j]))
                if role[visitors[0]] == 2:  # longer words don't visit shorter ones
                    found.append((home[j], visitors[i]))
    of, near = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    text = np.array(words.tolist() or [""])
    return _best(text[of], text[near], n[near])


def _placed(batches: Iterable[pa.RecordBatch], trees: dict[int, KdTree]) -> Iterator[pa.RecordBatch]:
    """Each word in its own cell and in those it visits."""
    for batch in batches:
        words, n = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            vectors = letter_counts(letters(words[own].tolist()))
            home = np.zeros(len(own), np.int64)
            if size in trees:
                for leaf, rows in trees[size].visits(vectors, np.zeros(len(own), np.int16)):
                    home[rows] = leaf
            for length, reach in ((size, 2), (size + 1, 1)):
                visits = trees[length].visits(vectors, np.full(len(own), reach, np.int16)) if length in trees else [(0, np.arange(len(own)))]
                for leaf, rows in visits:
                    role = np.where(home[rows] == leaf, 0, 1) if length == size else np.full(len(rows), 2)
                    at = own[rows]
                    yield pa.record_batch([pa.array(np.full(len(at), length, np.int32)), pa.array(np.full(len(at), leaf, np.int32)), pa.array(role.astype(np.int8)), pa.array(words[at], pa.string()), pa.array(n[at])], ["length", "cell", "role", "word", "n"])


def cell_trees(words: DataFrame, cell: int = CELL, sample: int = SAMPLE) -> dict[int, KdTree]:
    """For each length a tree whose leaves are cells of about ``cell`` words.

    It is fitted on about ``sample`` words. Lengths that the sample lacks have one
    cell. Every word is placed by it, whether it was in the sample or not.
    """
    total = words.count()
    share = min(1.0, sample / max(1, total))
    picked = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)))
    lengths: dict[int, list[str]] = {}
    for row in picked.select("word").collect():
        lengths.setdefault(len(row.word), []).append(row.word)
    trees = {size: KdTree(letter_counts(letters(own)), cell * share) for size, own in lengths.items()}
    for tree in trees.values():
        tree.leaves = []  # only their numbers matter
    return trees


def near_words(words: DataFrame, cell: int = CELL, sample: int = SAMPLE) -> DataFrame:
    """For each word (word, n) that has near ones: their number and the most frequent.

    Returns word, n_near, near_n and near; of equally frequent near words the first
    in code-point order is named.
    """
    placed = words.mapInArrow(partial(_placed, trees=cell_trees(words, cell, sample)), "length int, cell int, role byte, word string, n long")
    found = placed.groupBy("length", "cell").applyInArrow(_searched, "word string, near long, top_n long, top string")
    top = F.min(F.struct((-F.col("top_n")).alias("rank"), "top")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), top).select("word", "n_near", (-F.col("best.rank")).alias("near_n"), F.col("best.top").alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the chain of forms (word, form) that starts at each word ends: word, root.

    Every round doubles the steps taken, and each step leads to a word that is
    several times more frequent, so a few rounds do.
    """
    ends = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        after = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(ends.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ends = further.select("word", "root")
        if further.where("moved").isEmpty():
            return ends


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """What frequent word each word (word, n) is likely a variant of.

    Only words of ``min_length`` letters and ``min_count`` occurrences take part.
    Two are near if one letter is added, lost or replaced. The form of a word is its
    most frequent near word, if that occurs ``ratio`` times as often, and its root
    is where following the forms ends. Returns word, form, root, n, n_near and
    form_n. Null words are left out; no words give no rows. Each word is to occur in
    one row.
    """
    words = materialize(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = materialize(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
