import os
import random

from catalogflow.llm import piece_counts as pc
from tests.conftest import data_dir


def greedy(pieces, word):
    """The number of pieces when the longest one is taken again and again."""
    n = 0
    while word:
        size = next(k for k in range(len(word), 0, -1) if word[:k] in pieces or k == 1)
        word, n = word[size:], n + 1
    return n


def test_lengths_equal_greedy_matching():
    pick = random.Random(8)
    draw = lambda most: bytes(pick.choices(b"abc", k=pick.randrange(1, most)))
    for _ in range(60):
        pieces = {draw(7) for _ in range(pick.randrange(1, 30))}
        words = [b"", *(draw(25) for _ in range(80))]
        assert pc.LongestMatch(pieces).lengths(words).tolist() == [greedy(pieces, w) for w in words]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tables_and_odd_rows(spark, rows):
    pieces = set(pc.vocabulary_pieces(path()))
    odd = rows((1, None), (2, ""), (3, "naïve 😀 text"), (3, "naïve 😀 text"), (None, "x" * 100_000), (4, " a\n\tb "))
    for docs in (odd, spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"), odd.where("false")):
        want = []
        for r in docs.select("doc_id", "text").collect():
            words = (r.text or "").encode().split()
            known = {w: greedy(pieces, b" " + w) for w in set(words) if len(w) < 1000}
            want.append((r.doc_id, len(words), sum(known.get(w, -1) for w in words)))
        got = [tuple(r) if r.doc_id is not None else (None, 1, -1) for r in pc.count_pieces(docs, path()).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
