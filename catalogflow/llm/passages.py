"""Removing passages that an earlier document holds already.

A passage repeats where a window of ``WINDOW`` words occurs in a document with a
smaller id. Texts are searched against an FM-index, cut into shards by content:

1. Every window has an anchor, the five words in it with the smallest hash. Equal
   windows have equal anchors, so only stretches whose anchor occurs in several
   documents can repeat. They are a small part of a corpus.
2. Stretches with the same anchor go to the same shard, which indexes the distinct
   ones in an FM-index: the Burrows-Wheeler transform of their words in a wavelet
   matrix. Backward search gives the range of suffixes that start with a window,
   and with it the smallest id that the window occurs in.
3. An anchor may stand in more documents than a shard should hold, as that of a very
   common passage does. Its windows are summed up one by one instead, which
   spreads them over all tasks.

Whole copies of earlier texts repeat from end to end and are left out of all this.
The texts are shuffled once, by id; the search and the removal read the same shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.llm.rows import slices

WINDOW = 13
ANCHOR = 5
SHARD = 20_000  # stretches in a shard, more or less
CROWDED = 5_000  # documents with one anchor that a shard takes
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)  # odd 64-bit constants


def anchors(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window, number of windows and anchor hash of each stretch of one anchor.

    All texts are worked on at once, as one row of words; windows that reach from
    one text into the next are left out. Words with the same checksum can only make unlike
    stretches share an anchor, and those are compared word by word later.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = np.fromiter(map(crc32, chain.from_iterable(texts)), np.uint64, sizes.sum())
    if len(hashes) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    grams = sum(hashes[i : len(hashes) - ANCHOR + 1 + i] * MIX[i] for i in range(ANCHOR))
    grams = (grams ^ grams >> np.uint64(32)) * MIX[0]
    low, least, seen = grams, np.arange(len(grams)), 1
    while seen < WINDOW - ANCHOR + 1:  # the first of the smallest hashes among ever more neighbours
        step = min(seen, WINDOW - ANCHOR + 1 - seen)
        less = low[step:] < low[:-step]
        low, least = np.where(less, low[step:], low[:-step]), np.where(less, least[step:], least[:-step])
        seen += step
    text = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(text[: len(least)] == text[WINDOW - 1 :])
    new = np.flatnonzero(np.diff(least[at], prepend=-1))
    of = text[at[new]]
    return of, at[new] - (np.cumsum(sizes) - sizes)[of], np.diff(new, append=len(at)), grams[least[at[new]]].view(np.int64)


def _words(part: pa.RecordBatch) -> list[list[bytes]]:
    return [t.split() for t in part.column("text").cast(pa.binary()).to_pylist()]


def _anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        of, _, _, keys = anchors(_words(part))
        order = np.lexsort((keys, of))
        of, keys = of[order], keys[order]
        once = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(keys, prepend=0) != 0))
        yield pa.record_batch([part.column("id").take(pa.array(of[once])), pa.array(keys[once])], ["id", "key"])


def _placed(batches: Iterable[pa.RecordBatch], column: str, kinds: dict[str, pa.DataType], cut: Callable) -> Iterator[pa.RecordBatch]:
    """What ``cut`` makes of the stretches whose anchor is in ``column``, once a text.

    ``cut`` takes the words, first window, number of windows and anchor of a stretch
    and gives pairs of a place and values. Equal values of a text share one row, with
    all their places, so that a line repeated within a text costs no more rows.
    """
    for part in slices(batches, "text"):
        texts = _words(part)
        of, starts, n, keys = anchors(texts)
        bounds = np.searchsorted(of, np.arange(len(texts) + 1))
        owners, places, values = [], [], []
        for i, words in enumerate(texts):
            wanted = np.isin(keys[bounds[i] : bounds[i + 1]], part.column(column)[i].values.to_numpy())
            found = {}
            for j in (bounds[i] + np.flatnonzero(wanted)).tolist():
                for at, value in cut(words, int(starts[j]), int(n[j]), int(keys[j])):
                    found.setdefault(value, []).append(at)
            owners += [i] * len(found)
            places += found.values()
            values += found
        ids = [part.column(c).take(pa.array(owners, pa.int64())) for c in ("row", "id")]
        made = [pa.array([v[c] for v in values], kind) for c, kind in enumerate(kinds.values())]
        yield pa.record_batch([*ids, pa.array(places, pa.list_(pa.int32())), *made], ["row", "id", "at", *kinds])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"key": pa.int64(), "words": pa.binary()}
    return _placed(batches, "calm", kinds, lambda words, a, n, key: [(a, (key, b" ".join(words[a : a + n + WINDOW - 1])))])


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def each(words: list[bytes], a: int, n: int, key: int) -> list[tuple]:
        return [(i, (sha256(b" ".join(words[i : i + WINDOW])).digest(),)) for i in range(a, a + n)]

    return _placed(batches, "crowded", {"window": pa.binary()}, each)


class WaveletMatrix:
    """How often a symbol occurs before a position, from one bit row per level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self.bits, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level & 1).astype(np.uint8)
            packed = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64 + 64, np.uint8)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def _ones(self, level: int, position: np.ndarray) -> np.ndarray:
        word, rest = position >> 6, (position & 63).astype(np.uint64)
        return self.before[level][word] + np.bitwise_count(self.bits[level][word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        start = np.zeros_like(positions)
        for level in range(self.levels):
            one = symbols >> (self.levels - 1 - level) & 1 == 1
            a, b = self._ones(level, start), self._ones(level, positions)
            start = np.where(one, self.zeros[level] + a, start - a)
            positions = np.where(one, self.zeros[level] + b, positions - b)
        return positions - start


class FmIndex:
    """An FM-index over sequences of symbols from 1 up; zero ends each sequence.

    Suffixes are sorted by their first ``longest`` symbols at least, which is all
    that a search for up to ``longest`` symbols needs.
    """

    def __init__(self, text: np.ndarray, longest: int) -> None:
        rank, span = text, 1
        self.suffixes = np.argsort(rank)
        while span < longest:
            pair = rank * (len(text) + 1)  # ranks are at most the length of the text
            pair[:-span] += rank[span:]
            self.suffixes = np.argsort(pair)
            rank = np.empty_like(pair)
            rank[self.suffixes] = np.cumsum(np.diff(pair[self.suffixes], prepend=-1) != 0)
            span *= 2
        self.tree = WaveletMatrix(text[self.suffixes - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def ranges(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the suffixes that start with each row of symbols lie.

        A search ends early when one suffix or none is left. Its range then is that of
        the symbols read so far, which still lies in the only sequence they occur in.
        """
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.suffixes))
        open_ = np.arange(len(windows))
        for symbols in windows.T[::-1]:
            wanted = symbols[open_]
            low[open_], high[open_] = (self.first[wanted] + self.tree.rank(wanted, x[open_]) for x in (low, high))
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high


def least_ids(stretches: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For every window of every stretch: the least id of a stretch that holds it."""
    split = [s.split() for s in stretches]
    number = {w: i for i, w in enumerate(sorted(set().union(*split)), 1)}
    text = np.array([x for words in split for x in (*map(number.__getitem__, words), 0)], np.int64)
    of = np.cumsum(text == 0) - (text == 0)
    index = FmIndex(text, WINDOW)
    views = np.lib.stride_tricks.sliding_window_view(text, WINDOW)
    starts = np.flatnonzero((views != 0).all(axis=1))
    low, high = index.ranges(views[starts])
    owners = np.append(ids[of[index.suffixes]], np.iinfo(np.int64).max)
    least = owners[low]
    shared = np.flatnonzero(high - low > 1)
    if len(shared):
        begin, one, back = np.unique(low[shared], return_index=True, return_inverse=True)
        least[shared] = np.minimum.reduceat(owners, np.column_stack([begin, high[shared][one]]).ravel())[::2][back]
    return np.split(least, np.flatnonzero(np.diff(of[starts])) + 1)


def _searched(shard: pa.Table) -> pa.Table:
    """Spans of words that stand in a text of smaller id, of the stretches of one shard."""
    ids = shard.column("id").to_numpy()
    coded = shard.column("words").combine_chunks().dictionary_encode()
    piece = coded.indices.to_numpy()
    first = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first, piece, ids)
    early = least_ids(coded.dictionary.to_pylist(), first)
    sizes = np.fromiter(map(len, early), np.int64, len(early))
    starts = np.cumsum(sizes) - sizes
    n = sizes[piece]
    of = np.repeat(np.arange(len(piece)), n)  # every window of every occurrence
    place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    late = np.concatenate(early)[starts[piece][of] + place] < ids[of]
    of, place = of[late], place[late]
    new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1))  # neighbours make one span
    size = np.diff(new, append=len(of)) + WINDOW - 1
    at = shard.column("at").combine_chunks().take(pa.array(of[new]))
    places = at.flatten().to_numpy() + np.repeat(place[new], at.value_lengths().to_numpy())
    starts = pa.ListArray.from_arrays(at.offsets, pa.array(places.astype(np.int32)))
    return pa.table({"id": ids[of[new]], "row": shard.column("row").to_numpy()[of[new]], "starts": starts, "size": size.astype(np.int32)})


def _removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sizes, removed, hashes, texts = [], [], [], []
        for row, text, repeats in zip(*(c.to_pylist() for c in (part.column("row"), part.column("text").cast(pa.binary()), part.column("repeats")))):
            words = text.split()
            change = np.zeros(len(words) + 1, np.int64)
            for r in repeats or []:
                if r["row"] == row and len(words) >= WINDOW:
                    for start in r["starts"]:
                        change[start] += 1
                        change[min(start + r["size"], len(words))] -= 1
            kept = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered] if repeats else words
            texts.append(b" ".join(kept))
            sizes.append(len(words))
            removed.append(len(words) - len(kept))
            hashes.append(sha256(texts[-1]).hexdigest())
        yield pa.record_batch([part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(hashes, pa.string()), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_sha256", "kept"])


def whole_copies(rows: DataFrame) -> DataFrame:
    """Rows (id, row, copy): whether an earlier document has the same whole text."""
    known = materialize(rows.select("id", "row", F.unhex(F.sha2("text", 256)).alias("digest")))
    least = known.groupBy("digest").agg(F.min("id").alias("least"))
    return materialize(known.join(least, "digest").select("id", "row", (F.col("id") > F.col("least")).alias("copy")).distinct())


def shared_anchors(rows: DataFrame) -> DataFrame:
    """Anchors of every text (id, calm, crowded) that other documents have too."""
    each = rows.select("id", "text").mapInArrow(_anchored, "id long, key long")
    held = each.groupBy("key").agg(F.count("*").alias("held")).where("held > 1").select("key", (F.col("held") > CROWDED).alias("crowded"))
    return held.join(each, "key").groupBy("id").agg(*[F.collect_set(F.when(F.col("crowded") == c, F.col("key"))).alias(n) for n, c in (("calm", False), ("crowded", True))])


def repeated_spans(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans of ``size`` words (id, row, starts, size) that stand in an earlier document.

    ``texts`` holds ``rows`` partitioned by id, as the caller reads them too.
    """
    copies = whole_copies(rows)
    shared = materialize(shared_anchors(rows).join(copies.where("not copy").select("id").distinct(), "id", "left_semi"))  # keys of one text each

    cut = texts.join(shared.where("size(calm) > 0"), "id").select("row", "id", "text", "calm").mapInArrow(_cut, "row long, id long, at array<int>, key long, words binary")
    shards = 1 + (shared.agg(F.sum(F.size("calm"))).first()[0] or 0) // SHARD
    found = cut.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).groupBy("shard").applyInArrow(_searched, "id long, row long, starts array<int>, size int")

    windows = texts.join(shared.where("size(crowded) > 0"), "id").select("row", "id", "text", "crowded").mapInArrow(_windows, "row long, id long, at array<int>, window binary")
    late = windows.join(windows.groupBy("window").agg(F.min("id").alias("least")), "window").where("id > least")
    found = found.union(late.select("id", "row", F.col("at").alias("starts"), F.lit(WINDOW).alias("size")))
    return found.union(copies.where("copy").select("id", "row", F.array(F.lit(0)).alias("starts"), F.lit(2**31 - 1).alias("size")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words that earlier documents hold in the same passage.

    Returns ``id_col``, n_words, n_removed, kept_sha256 and kept, the words left,
    joined by single spaces. ``id_col`` holds integers. Words are what ASCII white
    space separates. Null texts have no words. Repeated rows are answered alike and
    take nothing from each other; rows without an id neither lose words nor take any.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).cast("long").alias("id"), text.alias("text"))
    known = rows.where("id is not null")
    texts = known.repartition("id")
    spans = repeated_spans(known, texts).groupBy("id").agg(F.collect_list(F.struct("row", "starts", "size")).alias("repeats"))  # of one text each
    joined = texts.join(spans, "id", "left").select("row", "id", "text", "repeats")
    whole = rows.where("id is null").withColumn("repeats", F.lit(None).cast(joined.schema["repeats"].dataType))
    return joined.union(whole).mapInArrow(_removed, "id long, n_words long, n_removed long, kept_sha256 string, kept string").withColumnRenamed("id", id_col)
