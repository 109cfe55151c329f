"""Token counts of greedy longest-match pieces, without building the pieces.

The vocabulary is a trie of bytes with failure links. Where a word can't go on in
the trie, the greedy tokens of what was read so far are fixed but for a rest that
is itself the start of a piece: the failure link leads to that rest, and the
number of tokens popped on the way is stored beside it. A word is so read once
from left to right, each byte popping tokens by table, and its length in tokens
is the sum of what was popped.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalogflow.llm.rows import slices

START = b" "  # stands before each word, as in the vocabulary's own pieces


class LongestMatch:
    """The automaton in flat arrays; single bytes always count as pieces."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        piece = [False]
        for text in {*pieces, *(bytes([b]) for b in range(256))}:
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece.append(False)
                node = children[node][byte]
            piece[node] = bool(node)
        fail, pops = [-1] * len(children), [0] * len(children)
        queue = deque([(0, b, c) for b, c in children[0].items()])
        while queue:
            parent, byte, node = queue.popleft()
            if piece[node]:
                fail[node], pops[node] = 0, 1
            else:  # pop the longest piece so far, then follow with the rest
                rest, popped = fail[parent], pops[parent]
                while rest >= 0 and byte not in children[rest]:
                    rest, popped = fail[rest], popped + pops[rest]
                fail[node], pops[node] = children[rest][byte], popped
            queue.extend((node, b, c) for b, c in children[node].items())
        edges = sorted((s << 8 | b, t) for s, own in enumerate(children) for b, t in own.items())
        self.keys = np.array([k for k, _ in edges], np.int64)
        self.targets = np.array([t for _, t in edges], np.int64)
        self.fail, self.pops = np.array(fail), np.array(pops)

    def lengths(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; all words read their next byte together."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(size) - size
        state = np.zeros(len(words), np.int64)
        count = np.zeros(len(words), np.int64)
        step, live = 0, np.flatnonzero(size)
        while len(live):
            todo = live
            while len(todo):
                key = state[todo] << 8 | text[begin[todo] + step]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                state[todo[found]] = self.targets[at[found]]
                todo = todo[~found]
                count[todo] += self.pops[state[todo]]
                state[todo] = self.fail[state[todo]]
            step += 1
            live = live[size[live] > step]
        while (left := np.flatnonzero(state)).size:
            count[left] += self.pops[state[left]]
            state[left] = self.fail[state[left]]
        return count


def vocabulary_pieces(path: str) -> list[bytes]:
    """The byte strings of a byte-level vocabulary file, special tokens left out."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    ids = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    return [bytes(map(byte.__getitem__, piece)) for piece in ids if all(c in byte for c in piece)]


def _counted(batches: Iterable[pa.RecordBatch], automaton: LongestMatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        texts = [t.split() for t in part.column("text").cast(pa.binary()).to_pylist()]
        distinct = list(set().union(*texts))
        size = dict(zip(distinct, automaton.lengths([START + w for w in distinct]).tolist()))
        counts = [sum(map(size.__getitem__, words)) for words in texts]
        yield pa.record_batch([part.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())], ["id", "n_words", "n_tokens"])


def count_pieces(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and greedy longest-match tokens (``id_col``, n_words, n_tokens) of every text.

    Words are what ASCII white space separates, each read with a space before
    it. Null and empty texts have none. Each row is answered, repeated ones too.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    automaton = LongestMatch(vocabulary_pieces(vocabulary_path))
    return rows.mapInArrow(partial(_counted, automaton=automaton), f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
