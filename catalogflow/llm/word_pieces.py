"""BPE encoding and decoding with a compiled lexicon of frequent words.

Frequent words are compiled once, with the ids they encode to, into a minimal
acyclic automaton: words share their beginnings as in a trie and their endings
too, as equal states are merged. Each transition says how many words it skips,
so that walking a word yields its number and, with that, its ids. The file is
sent to the executors, and all Python workers of a machine map the same pages of
memory. Words that the lexicon lacks are merged pair by pair, exactly as the
vocabulary's merge list demands, so its size changes the speed alone.
"""

from __future__ import annotations

import atexit
import heapq
import json
import os
import re
import shutil
import tempfile
import unicodedata
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.llm.rows import slices

LEXICON_WORDS = 500_000  # at most; a word must hold this fraction of the corpus
KEPT_WORDS = 300_000  # words that a task keeps as encoded; then it starts afresh
SHORT = 64  # bytes of a word up to which its pairs are simply scanned
NONE = 1 << 62
# The vocabulary's splitting rule: letters, contractions, single digits, other signs.
PATTERN = r"\p{L}+|'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]+"
# The same for lower-case text in Latin script, whose letters can be listed.
LATIN, LETTERS, NUMBERS = r"\x00-\u017f", "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"
LATIN_PATTERN = rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{NUMBERS}]|[^\x09-\x0d \x85\xa0{LETTERS}{NUMBERS}]+"
END = "</w>"


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Pieces, merges and special tokens of a word BPE file, as its library applies them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.merges = {}
        for rank, (a, b) in enumerate(data["model"]["merges"]):
            self.merges[ids[a], ids[b]] = rank << 32 | ids[a + b]  # the lowest rank is the smallest number
        signs = byte_signs()
        self.inner = [ids[s] for s in signs]
        self.last = [ids[s + END] for s in signs]
        self.words, self.latin_words = regex.compile(PATTERN), re.compile(LATIN_PATTERN)
        self.beyond_latin = re.compile(f"[^{LATIN}]")
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def split(self, text: str) -> list[str]:
        """Words in normal form and lower case; special tokens stay as they are."""
        if self.cut and any(s in text for s in self.special):
            parts = self.cut.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        # a sigma is lowered on its own, whatever follows it
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return (self.words if self.beyond_latin.search(text) else self.latin_words).findall(text)

    def merge(self, word: str) -> list[int]:
        """The ids of one word: always merge the pair that comes first in the list."""
        if word in self.special:
            return [self.special[word]]
        data = word.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        if len(ids) > SHORT:
            return self._merge_long(ids)
        find = self.merges.get
        ranks = [find(pair, NONE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NONE:
            i = ranks.index(best)
            ids[i : i + 2] = [best & 0xFFFFFFFF]
            del ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), NONE)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), NONE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, whose time hardly grows faster than the word."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(found, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (found := self.merges.get(pair))]
        heapq.heapify(heap)
        while heap:
            found, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = found & 0xFFFFFFFF, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) >= 0 and (found := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(heap, (found, a, (ids[a], ids[b])))
        return [i for i in ids if i >= 0]

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by spaces, which is how a vocabulary without a decoder reads."""
        return " ".join(map(self.tokens.__getitem__, ids))


class Lexicon:
    """A minimal acyclic automaton from words to lists of ids, in flat arrays."""

    PARTS = ("keys", "targets", "skips", "final", "starts", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.arrays = arrays

    @classmethod
    def build(cls, outputs: dict[str, list[int]]) -> Lexicon:
        """Compile words in sorted order, merging each finished state with an equal one."""
        words = sorted((w.encode(), ids) for w, ids in outputs.items() if w)
        register: dict[tuple, int] = {}
        states: list[tuple] = []
        size: list[int] = []

        def close(node: list) -> int:
            sign = (node[0], tuple(node[1]))
            if sign not in register:
                register[sign] = len(states)
                states.append(sign)
                size.append(node[0] + sum(size[t] for _, t in node[1]))
            return register[sign]

        path, last = [[False, []]], b""  # open states along the last word
        for word, _ in [*words, (b"", [])]:
            shared = len(os.path.commonprefix([word, last]))
            while len(path) - 1 > shared:
                done = close(path.pop())
                path[-1][1].append((last[len(path) - 1], done))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = path[-1][0] or bool(word)
            last = word
        root = close(path[0])
        keys, targets, skips = [], [], []
        for s, (final, edges) in enumerate(states):
            passed = int(final)
            for byte, t in edges:
                keys.append(s << 8 | byte)
                targets.append(t)
                skips.append(passed)
                passed += size[t]
        lens = [len(ids) for _, ids in words]
        return cls({
            "keys": np.array(keys, np.int32), "targets": np.array(targets, np.int32), "skips": np.array(skips, np.int32),
            "final": np.array([f for f, _ in states], np.int32), "starts": np.cumsum([0, *lens], dtype=np.int32),
            "ids": np.array([i for _, ids in words for i in ids] + [root], np.int32),
        })

    def save(self, path: str) -> None:
        parts = [self.arrays[p] for p in self.PARTS]
        np.concatenate([np.array([len(p) for p in parts], np.int32), *parts]).tofile(path)

    @classmethod
    def open(cls, path: str) -> Lexicon:
        data = np.memmap(path, np.int32, "r")
        ends = np.cumsum(data[: len(cls.PARTS)]) + len(cls.PARTS)
        return cls({p: data[a:b] for p, a, b in zip(cls.PARTS, [len(cls.PARTS), *ends], ends)})

    def look_up(self, words: list[str]) -> list[list[int] | None]:
        """The ids of each word, or None: all words take their next step together."""
        a = self.arrays
        data = [w.encode() for w in words]
        length = np.fromiter(map(len, data), np.int64, len(data))
        text = np.frombuffer(b"".join(data), np.uint8)
        begin = np.cumsum(length) - length
        state = np.full(len(words), a["ids"][-1], np.int64)
        number = np.zeros(len(words), np.int64)
        live, step = np.flatnonzero(length), 0
        state[length == 0] = -1
        while len(live) and len(a["keys"]):
            key = state[live] << 8 | text[begin[live] + step]
            at = np.minimum(np.searchsorted(a["keys"], key.astype(np.int32)), len(a["keys"]) - 1)
            found = a["keys"][at] == key
            state[live] = np.where(found, a["targets"][at], -1)
            number[live] += a["skips"][at]
            step += 1
            live = live[found & (length[live] > step)]
        known = (state >= 0) & (a["final"][state] == 1) & bool(len(a["keys"]))
        starts = a["starts"]
        return [a["ids"][starts[n] : starts[n + 1]].tolist() if k else None for n, k in zip(number, known)]


@lru_cache(maxsize=2)
def _opened(vocabulary: str, lexicon: str) -> tuple[Vocabulary, Lexicon]:
    return Vocabulary(SparkFiles.get(vocabulary)), Lexicon.open(SparkFiles.get(lexicon))


class Encoder:
    """Ids of words: the lexicon first, exact merges for the rest."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.ids: dict[str, bytes] = {}
        self.text: dict[str, bytes] = {}

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Encode and decode every word of some split texts that isn't kept yet."""
        if len(self.ids) > KEPT_WORDS:
            self.ids, self.text = {}, {}
        new = list(set().union(*texts) - self.ids.keys())
        for word, ids in zip(new, self.lexicon.look_up(new)):
            ids = ids if ids is not None else self.vocabulary.merge(word)
            self.ids[word] = pack(f"<{len(ids)}I", *ids)
            self.text[word] = self.vocabulary.decode(ids).encode()


def frequent_words(docs: DataFrame, text_col: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The words of letters that make up at least ``1 / limit`` of them, counted over all texts.

    No more than ``limit`` words can do so, which bounds what the driver gets
    without sorting the words.
    """
    words = F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"\p{L}+"), F.lit(0)))
    counts = materialize(docs.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n")).where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r.word for r in counts.where(F.col("n") * limit >= total).select("word").collect()]


def _send(docs: DataFrame, text_col: str, vocabulary_path: str, lexicon_words: int) -> tuple[str, str]:
    """Give the executors the vocabulary and the corpus's lexicon; returns their file names."""
    vocabulary = Vocabulary(vocabulary_path)
    lexicon = Lexicon.build({w: vocabulary.merge(w) for w in frequent_words(docs, text_col, lexicon_words)})
    # Executors that join later still fetch the files, so the driver keeps them until it ends.
    folder = tempfile.TemporaryDirectory(prefix="word-pieces-")
    atexit.register(folder.cleanup)
    names = [f"{kind}-{uuid.uuid4().hex}" for kind in ("vocabulary", "lexicon")]
    shutil.copyfile(vocabulary_path, os.path.join(folder.name, names[0]))
    lexicon.save(os.path.join(folder.name, names[1]))
    for name in names:
        docs.sparkSession.sparkContext.addFile(os.path.join(folder.name, name))
    return names[0], names[1]


def _encoded(batches: Iterable[pa.RecordBatch], files: tuple[str, str], with_ids: bool) -> Iterator[pa.RecordBatch]:
    vocabulary, lexicon = _opened(*files)
    encoder = Encoder(vocabulary, lexicon)
    for part in slices(batches, "text"):
        texts = [vocabulary.split(t) for t in part.column("text").to_pylist()]
        encoder.learn(texts)
        ids = [b"".join(map(encoder.ids.__getitem__, words)) for words in texts]
        columns = [
            part.column("id"),
            pa.array([len(i) // 4 for i in ids], pa.int64()),
            pa.array([sha256(i).hexdigest() for i in ids]),
            # a text reads as its words do, joined as tokens are
            pa.array([sha256(b" ".join(map(encoder.text.__getitem__, words))).hexdigest() for words in texts]),
        ]
        names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
        if with_ids:
            columns.append(pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i in ids], pa.list_(pa.int32())))
            names.append("ids")
        yield pa.record_batch(columns, names)


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", lexicon_words: int = LEXICON_WORDS, with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, and digests of the ids and of the decoded text.

    Returns ``id_col``, n_tokens, ids_sha256 (of little-endian 32-bit ids),
    decoded_sha256 (of UTF-8) and, with ``with_ids``, the ids themselves. A null
    text counts as empty and has no tokens. One row comes out for each row that
    goes in, repeated rows and null ids included; no rows give no rows.
    """
    files = _send(docs, text_col, vocabulary_path, lexicon_words)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return rows.mapInArrow(partial(_encoded, files=files, with_ids=with_ids), schema).withColumnRenamed("id", id_col)


def _decoded(batches: Iterable[pa.RecordBatch], tokens: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [" ".join(map(tokens.__getitem__, ids or [])) for ids in batch.column("ids").to_pylist()]
        yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def decode_ids(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The texts (``id_col``, text) that lists of ids stand for; a null list reads as empty."""
    tokens = [t for _, t in sorted(Vocabulary(vocabulary_path).tokens.items())]
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = encoded.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(partial(_decoded, tokens=tokens), f"id {kind}, text string").withColumnRenamed("id", id_col)
