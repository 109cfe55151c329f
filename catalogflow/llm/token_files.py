"""Token ids in files that give any token at once, without decoding what stands before it.

Ids are stored as directly addressable codes. Each is cut into chunks of eight
bits, and the chunks of one place form a level: the first level has a chunk of
every id, the next one only of those ids that go on, and so forth. A bitmap says
which ids go on, and a directory of its set bits up to every 512th says where in
the next level they do. Frequent ids are small in most vocabularies, so much of a
corpus takes one byte a token, and a reader finds token ``i`` with one look-up a
level.

Documents are sorted by id over all files. A file also lists its documents and
where each ends, so it can be read on its own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial
from struct import pack, unpack_from
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalogflow.config import materialize
from catalogflow.llm.rows import slices
from catalogflow.llm.word_pieces import byte_signs

FILE_TOKENS = 16_000_000  # from which on a file is closed
READ_TOKENS = 4_000_000  # read at once
NO_ID = -(1 << 63)  # stands for a missing document id, which is sorted first
MAGIC = b"TOKENS01"
# How byte-level vocabularies cut a text: contractions, words, numbers and signs with the blank before them, white space.
PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class AddressableCodes:
    """Numbers below 2**32 in levels of chunks: ``codes[positions]`` reads any of them."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.levels = levels  # of each: chunks, bitmap of those that go on, set bits before every 512th

    @classmethod
    def encode(cls, numbers: np.ndarray) -> AddressableCodes:
        levels, rest = [], numbers.astype(np.uint32)
        while True:
            more = rest > 255
            bits = np.packbits(np.append(more, np.zeros(-len(more) % 512 + 512, bool)), bitorder="little").view(np.uint64)
            ranks = np.cumsum(np.bitwise_count(bits).reshape(-1, 8).sum(axis=1, dtype=np.int64))
            levels.append(((rest & 255).astype(np.uint8), bits, np.append(0, ranks[:-1])))
            rest = rest[more] >> np.uint32(8)
            if not len(rest):
                return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _ahead(self, level: int, at: np.ndarray) -> np.ndarray:
        """Where in the next level the chunks go on that come at ``at`` or after."""
        _, bits, ranks = self.levels[level]
        word = at >> 6
        before = ranks[at >> 9] + np.bitwise_count(bits[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
        for back in range(1, 8):  # whole words since the last entry of the directory
            inside = word & 7 >= back
            before[inside] += np.bitwise_count(bits[word[inside] - back])
        return before

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        at = np.asarray(positions, np.int64)
        found, which = np.zeros(len(at), np.uint32), np.arange(len(at))
        for level, (chunks, bits, _) in enumerate(self.levels):
            found[which] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            more = bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1
            which, at = which[more], self._ahead(level, at[more])
        return found

    def stretch(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """All numbers from ``start`` to before ``end``, whose chunks are neighbours in every level."""
        chunks, bits, _ = self.levels[level]
        found = chunks[start:end].astype(np.uint32)
        marks = np.unpackbits(bits.view(np.uint8)[start >> 3 : (end + 7) >> 3], bitorder="little")
        more = marks[start & 7 :][: end - start].view(bool)
        if more.any():
            at = int(self._ahead(level, np.array([start]))[0])
            found[more] |= self.stretch(at, at + int(more.sum()), level + 1) << np.uint32(8)
        return found


class TokenFile:
    """One file: documents in order of their ids, with the token ids of each."""

    def __init__(self, doc_ids: np.ndarray, ends: np.ndarray, codes: AddressableCodes) -> None:
        self.doc_ids, self.ends, self.codes = doc_ids, ends, codes

    def to_bytes(self) -> bytes:
        arrays = [self.doc_ids.astype("<i8"), self.ends.astype("<i8"), *(a for level in self.codes.levels for a in level)]
        sizes = [a.nbytes for a in arrays]
        padded = [a.tobytes() + bytes(-a.nbytes % 8) for a in arrays]
        return b"".join([MAGIC, pack("<q", len(sizes)), pack(f"<{len(sizes)}q", *sizes), *padded])

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> TokenFile:
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a file of token ids")
        n = unpack_from("<q", data, 8)[0]
        at, parts = 16 + 8 * n, []
        for i, size in enumerate(unpack_from(f"<{n}q", data, 16)):
            kind = "<i8" if i < 2 else (np.uint8, np.uint64, np.int64)[(i - 2) % 3]
            parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
            at += size + -size % 8
        return cls(parts[0], parts[1], AddressableCodes([tuple(parts[i : i + 3]) for i in range(2, n, 3)]))

    def token(self, position: int) -> int:
        return int(self.codes[np.array([position])][0])

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """The id and token ids of every document, read in stretches of many tokens."""
        starts = np.append(0, self.ends[:-1])
        first = 0
        while first < len(self.ends):
            last = max(first + 1, int(np.searchsorted(self.ends, starts[first] + READ_TOKENS, "right")))
            tokens = self.codes.stretch(int(starts[first]), int(self.ends[last - 1]))
            for i in range(first, last):
                yield int(self.doc_ids[i]), tokens[starts[i] - starts[first] : self.ends[i] - starts[first]]
            first = last


class Vocabulary:
    """A byte-level BPE file of the ``tokenizers`` library, encoded by a library that merges faster.

    Both give the same ids as long as merges are listed in the order of their ids,
    which is how such vocabularies are made; others are refused. The faster one gives
    up on white space of many thousand characters, and then the first one encodes.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids = data["model"]["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in data["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} lists merges in another order than ids")
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        byte = {sign: n for n, sign in enumerate(byte_signs())}
        ranks = {bytes(map(byte.__getitem__, token)): n for token, n in ids.items() if token not in special}
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.path = path

    @cached_property
    def patient(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def _written(batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int, root: str) -> Iterator[pa.RecordBatch]:
    """Encode sorted documents into files; a row for each file names it and its place."""
    encoder, end = _vocabulary(vocabulary), pack("<I", end_id)
    files, base = fs.FileSystem.from_uri(root)
    ids: list[int] = []
    sizes: list[int] = []
    tokens: list[bytes] = []
    held = number = 0

    def close() -> pa.RecordBatch:
        name = f"{uuid.uuid4().hex}.tokens"  # a task that runs again writes its own
        codes = AddressableCodes.encode(np.frombuffer(b"".join(tokens), "<u4"))
        with files.open_output_stream(f"{base.rstrip('/')}/{name}") as out:
            out.write(TokenFile(np.array(ids), np.cumsum(sizes), codes).to_bytes())
        return pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([number]), pa.array([name]), pa.array([held])], ["part", "number", "file", "n_tokens"])

    for part in slices(batches, "text"):
        for doc_id, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
            own = encoder.encode(text).tobytes()
            ids.append(NO_ID if doc_id is None else doc_id)
            sizes.append(len(own) // 4 + 1)
            tokens += [own, end]
            held += sizes[-1]
            if held >= FILE_TOKENS:
                yield close()
                ids, sizes, tokens, held, number = [], [], [], 0, number + 1
    if ids:
        yield close()


def write_tokens(docs: DataFrame, vocabulary_path: str, root: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token ids of every whole text, each followed by ``end_id``, in order of document ids.

    Returns one row for each file in ``root``: file, start (tokens in all files before
    it) and n_tokens. Only files that it names belong to the result: a task that was
    run twice leaves others behind. ``root`` is a folder on shared storage, as an
    absolute path or URI. A null text has no ids but the last. Documents of one id are
    sorted by text; those without an id come first.
    """
    spark = docs.sparkSession
    files, base = fs.FileSystem.from_uri(root)
    files.create_dir(base, recursive=True)
    spark.sparkContext.addFile(vocabulary_path)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    write = partial(_written, vocabulary=vocabulary_path.rpartition("/")[2], end_id=end_id, root=root)
    found = materialize(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, "part long, number long, file string, n_tokens long"))
    # one row for many millions of tokens, so their order can be told in one task
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return found.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def _read(batches: Iterable[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    files, base = fs.FileSystem.from_uri(root)
    for batch in batches:
        for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            with files.open_input_file(f"{base.rstrip('/')}/{name}") as source:
                content = TokenFile.from_bytes(source.read())
            rows = [(None if i == NO_ID else i, len(own), crc32(own.astype("<u4").tobytes())) for i, own in content.documents()]
            ids, sizes, sums = zip(*rows)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(start + np.append(0, content.ends[:-1])), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])


def read_tokens(written: DataFrame, root: str, id_col: str = "doc_id") -> DataFrame:
    """What the files of :func:`write_tokens` hold: ``id_col``, start, n_tokens and ids_crc32 of each document.

    ``start`` counts the tokens of all documents before it, and the checksum is that
    of its ids as little-endian 32-bit integers.
    """
    spread = written.repartition(written.sparkSession.sparkContext.defaultParallelism)  # few rows, much work
    return spread.mapInArrow(partial(_read, root=root), "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)

