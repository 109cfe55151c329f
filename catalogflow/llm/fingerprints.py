"""Near copies by SimHash fingerprints, found through shared bytes.

A fingerprint has 64 bits, or eight bytes. Two fingerprints that differ in at
most ``max_bits`` bits differ in at most that many bytes, so they share at least
``8 - max_bits`` bytes at the same positions. The index counts exactly that: each
distinct fingerprint is posted under every choice of that many of its bytes, and
two fingerprints meet in a posting if, and only if, their tally of shared bytes
reaches the minimum. A posting leaves ``max_bits`` bytes open and so has a fixed
greatest size (65,536 fingerprints for two bits) however large the corpus is.
Fingerprints that meet are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalogflow.config import materialize
from catalogflow.llm.components import connected_components
from catalogflow.llm.rows import remove_rows, row_key, slices

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIECES = 1 << 18  # shingles hashed at a time, which bounds the memory of a very long text


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of UTF-8 text over its word shingles, as a signed 64-bit integer.

    A-Z are lower-cased and words are what ASCII white space separates. Fewer
    words than a shingle make one shingle; no words make zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(len(words), shingle_words) - 1 :] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), PIECES):
        parts = [joined[a:b] for a, b in zip(starts[at : at + PIECES], ends[at : at + PIECES])]
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(parts))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        found = [fingerprint(t, shingle_words) for t in part.column("text").cast(pa.binary()).to_pylist()]
        yield pa.record_batch([part.column("id"), part.column("row_key"), pa.array(found, pa.int64())], ["id", "row_key", "fingerprint"])


def links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs within ``max_bits`` bits that join all fingerprints so reachable.

    Starts at any fingerprint and moves on to what is near it, so that each one
    is linked once, not to all its neighbours.
    """
    found = []
    left = prints
    while len(left):
        near, left = [left[0]], left[1:]
        while near:
            one = near.pop()
            close = np.bitwise_count(left ^ one) <= max_bits
            if close.any():
                near.extend(left[close])
                found.extend((int(one), int(x)) for x in left[close])
                left = left[~close]
    return found


def _verified(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for posting in batch.column("prints"):
            found += links(posting.values.to_numpy().view(np.uint64), max_bits)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within ``max_bits`` bits."""
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = F.explode(F.array(*[F.struct(F.lit(i).cast("short").alias("bytes"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)]))
    postings = prints.select("fingerprint", posted.alias("at")).groupBy("at.bytes", "at.shared").agg(F.collect_list("fingerprint").alias("prints"))
    return postings.where("size(prints) > 1").select("prints").mapInArrow(partial(_verified, max_bits=max_bits), "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For every row: its fingerprint and the smallest id reachable through links.

    Returns ``id_col``, fingerprint (16 hex digits), component_id and row_key.
    Texts link when their fingerprints differ in at most ``max_bits`` bits. Null
    texts count as empty, and all texts without words link, as their fingerprint
    is zero. Repeated rows give repeated results. A null id is no component's
    smallest id unless all its ids are null. No rows give no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), row_key(id_col, text_col).alias("row_key"))
    schema = rows.select("id", "row_key", F.lit(0).cast("long").alias("fingerprint")).schema
    prints = materialize(rows.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), schema))
    # Equal fingerprints become one node, so a text that a third of all rows share is compared once.
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"), F.count("*").alias("n")))
    roots = connected_components(linked_fingerprints(nodes.select("fingerprint"), max_bits)).toDF("fingerprint", "root")
    grouped = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"), F.sum("n").alias("size"))
    of_print = grouped.join(least.where("size > 1"), "root").select("fingerprint", "component_id", F.lit(True).alias("shared"))
    found = prints.join(of_print, "fingerprint", "left")
    return found.select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("shared"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        "row_key",
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of every group of near copies: the smallest id."""
    found = near_copies(docs, id_col, text_col, shingle_words, max_bits)
    gone = found.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select("row_key")
    return remove_rows(docs, gone, id_col, text_col)
