"""What each quality filter removes, whatever the order in which filters run.

Every document gets a mask of the filters that it fails. Four of them look at its
own text. The fifth removes copies: texts that a document of smaller id has too.
They are found in compressed tries, which hold whole texts and, where a text ends,
the smallest id of those that have it:

1. Every task inserts its own texts. Where a smaller id ends at the same place, a
   document is a copy, and only the others go on with their text.
2. Those are dealt out by text prefixes. Prefixes are as long as it takes to part
   the texts, so that many texts with one beginning are still spread.
3. Tries of all texts between two prefixes tell which of these are copies.

The masks are then counted, and any order of filters follows from the counts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.llm.rows import slices

FILTERS = "ABCDE"  # short, repetitive, shouting, signs, copy
MIN_WORDS = 100
MIN_DISTINCT = 80  # percent of the words
MAX_CAPITALS = 10  # percent of the characters
CAPITALS, SIGNS = bytes(range(65, 91)), b"#$%&*|"
TRIE_BYTES = 64 << 20  # of texts in one trie, more or less
SAMPLED = 16  # texts that prefixes are chosen from, for each trie


class TextTrie:
    """A compressed trie of whole texts with the smallest id at the end of each."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]  # bytes on the way here, children by first byte, smallest id
        self.size = 0

    def insert(self, text: bytes, own: int) -> int:
        """Add a text; returns the smallest id that it has now."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, own]
                self.size += len(text) - at
                return own
            label = child[0]
            if not text.startswith(label, at):
                same = self._shared(label, text, at)
                child[0] = label[same:]
                child = node[1][text[at]] = [label[:same], {label[same]: child}, None]
            at += len(child[0])
            node = child
        if node[2] is None or own < node[2]:
            node[2] = own
        return node[2]

    @staticmethod
    def _shared(label: bytes, text: bytes, at: int) -> int:
        """How many bytes of the label the text goes on with, by halving."""
        low, high = 1, min(len(label), len(text) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if text.startswith(label[:middle], at):
                low = middle
            else:
                high = middle - 1
        return low

    def least(self, text: bytes) -> int:
        """The smallest id of a text that was inserted."""
        node, at = self.root, 0
        while at < len(text):
            node = node[1][text[at]]
            at += len(node[0])
        return node[2]


def failures(text: bytes, characters: int) -> int:
    """The filters that a text fails by itself, one bit for each."""
    words = text.split()
    short = len(words) < MIN_WORDS
    repetitive = 100 * len(set(words)) < MIN_DISTINCT * len(words)
    shouting = 100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS * characters
    signs = len(text.translate(None, SIGNS)) < len(text)
    return short | repetitive << 1 | shouting << 2 | signs << 3


COPY = 1 << FILTERS.index("E")
ROW = "id long, part string, mask int, trie int, text binary"


def _judged(batches: Iterable[pa.RecordBatch], prefixes: Broadcast) -> Iterator[pa.RecordBatch]:
    """Masks of all documents; the text stays with those that may be no copy."""
    trie, bounds = TextTrie(), prefixes.value
    for part in slices(batches, "text"):
        if trie.size > TRIE_BYTES:
            trie = TextTrie()
        ids, texts = part.column("id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()
        for own, text in zip(ids, texts):
            if own is not None:
                trie.insert(text, own)
        masks, tries = [], []
        for n, (own, text, characters) in enumerate(zip(ids, texts, part.column("characters").to_pylist())):
            copy = own is not None and trie.least(text) < own
            masks.append(failures(text, characters) | COPY * copy)
            tries.append(None if copy or own is None else bisect_right(bounds, text))
            if tries[-1] is None:
                texts[n] = None
        yield pa.record_batch([part.column("id"), part.column("part"), pa.array(masks, pa.int32()), pa.array(tries, pa.int32()), pa.array(texts, pa.binary())], ["id", "part", "mask", "trie", "text"])


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the copies among the documents of each trie, which come one trie after the other.

    Documents of a trie are sorted by id, so the first one that a text comes with
    has the smallest id.
    """
    trie, current = TextTrie(), None
    for part in slices(batches, "text"):
        masks = part.column("mask").to_pylist()
        for n, (number, own, text) in enumerate(zip(*(part.column(c).to_pylist() for c in ("trie", "id", "text")))):
            if text is None:
                continue
            if number != current:
                trie, current = TextTrie(), number
            if trie.insert(text, own) < own:
                masks[n] |= COPY
        yield pa.record_batch([part.column("id"), part.column("part"), pa.array(masks, pa.int32())], ["id", "part", "mask"])


def _cut(batches: Iterable[pa.RecordBatch], size: float) -> Iterator[pa.RecordBatch]:
    """Of sorted texts: the shortest prefix that parts neighbours, each time ``size`` bytes have passed."""
    held, last, found = 0, None, []
    for part in slices(batches, "text"):
        for text in part.column("text").to_pylist():
            if held >= size and text != last:
                same = TextTrie._shared(last, text, 0) if last and text[:1] == last[:1] else 0
                found.append(text[: same + 1])
                held = 0
            held += len(text)
            last = text
    yield pa.record_batch([pa.array(found, pa.binary())], ["prefix"])


def text_prefixes(texts: DataFrame, size: int = TRIE_BYTES, sampled: int = SAMPLED) -> list[bytes]:
    """Prefixes that cut all texts, in sorted order, into ranges of about ``size`` bytes.

    Ranges are smaller where there would be fewer than four for each core. They are chosen on a sample of ``sampled`` texts a range and are as many as there
    are ranges. All texts are dealt out by them, whether sampled or not.
    """
    total, n = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    size = min(size, 1 + total // (4 * texts.sparkSession.sparkContext.defaultParallelism))
    share = min(1.0, sampled * (total / size + 1) / max(1, n))
    # a range of the sample is cut once it has a range's share of the bytes
    some = materialize(texts.where(F.rand(7) < share).select(F.col("text").cast("binary").alias("text")))
    return sorted({r.prefix for r in some.orderBy("text").mapInArrow(partial(_cut, size=size * share), "prefix binary").collect()})


def failure_masks(docs: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which filters every document fails: id, part and mask, the first filter in the lowest bit.

    A text fails A with fewer than 100 words, B if under 80% of its words are
    different, C if over 10% of its characters are capitals from A to Z, D if it holds
    any of ``#$%&*|``, and E if a document of smaller id has the same text. ``id_col``
    holds integers. A null text counts as empty and a null part is "". Rows without an
    id are no copies and have none; repeated rows are no copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"), F.char_length(text).alias("characters"), text.alias("text"))
    prefixes = docs.sparkSession.sparkContext.broadcast(text_prefixes(rows.select("text")))
    judged = rows.mapInArrow(partial(_judged, prefixes=prefixes), ROW)
    # known copies have no text to compare and are spread by their ids
    place = F.coalesce("trie", F.pmod(F.xxhash64("id"), F.lit(1 << 16)).cast("int"))
    dealt = judged.repartition(place).sortWithinPartitions("trie", "id")
    return dealt.mapInArrow(_compared, "id long, part string, mask int")


def _orders() -> Column:
    """Every order of the filters, step by step: the filter there and those before it, as bits."""
    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(n + 1).alias("step"), F.lit(1 << FILTERS.index(name)).alias("own"), F.lit(sum(1 << FILTERS.index(f) for f in order[:n])).alias("before"))
        for order in permutations(FILTERS) for n, name in enumerate(order)
    ]
    return F.array(*steps)


def order_report(masks: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality", toxic_col: str = "toxic") -> DataFrame:
    """What each step of every order of the filters removes, for each part.

    Returns part, filter_order, step and counts of documents: kept after the step,
    removed by it, redundant (they fail its filter but went before), unique_fails (they
    fail no other filter), good_lost and toxic_lost (removed here and labelled 1), and
    shapley, what its filter removes in all orders together. A document with several
    labels counts as good or toxic if any says so.
    """
    marks = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg((F.max(good_col) == 1).alias("good"), (F.max(toxic_col) == 1).alias("toxic"))
    known = masks.join(marks, "id", "left").select("part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    counts = known.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))  # at most 128 rows a part
    steps = counts.select("*", F.explode(_orders()).alias("s")).select("part", "mask", "good", "toxic", "n", "s.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    here = fails & ~gone

    def total(rows: Column, n: Column = F.col("n")) -> Column:
        return F.sum(F.when(rows, n).otherwise(0)).cast("long")

    orders = factorial(len(FILTERS))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(here).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"), total(here & F.col("good")).alias("good_lost"), total(here & F.col("toxic")).alias("toxic_lost"),
        # of the filters that a document fails, each is the first in an equal share of the orders
        total(fails, F.col("n") * (F.lit(orders) / F.greatest(F.bit_count("mask"), F.lit(1))).cast("long")).alias("shapley"),
    )
