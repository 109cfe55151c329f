"""Spelling variants against a comparison of all words, on invented words."""

import random
import re
from collections import Counter

from catalogflow.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [(-n, v) for v, n in words.items() if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in words}
    forms = {w: (min(x)[1] if x and -min(x)[0] >= 10 * words[w] else None) for w, x in near.items()}

    def root(word):
        return word if forms[word] is None else root(forms[word])

    return {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def made_up(seed, size):
    random.seed(seed)
    words = Counter()
    for _ in range(size):
        word = "".join(random.choices("abdeéß", k=random.choice([6, 7, 7, 8, 9])))
        words[word] += random.choice([1, 2, 30, 4000])
        if random.random() < 0.5:
            at = random.randrange(len(word))
            words[word[:at] + word[at + 1 :]] += random.choice([2, 40])
    return words


def test_all_near_words_are_found(spark):
    words = made_up(1, 700) | {"a" * 400: 5, "a" * 401: 90, "b" + "a" * 400: 2}
    table = spark.createDataFrame([*words.items(), (None, 7)], "word string, n long")
    found = {tuple(r) for r in spelling.spelling_variants(table).collect()}
    assert found == brute(words) and sum(r[1] is not None for r in found) > 20


def test_many_cells_change_nothing(spark):
    words = made_up(2, 900)
    table = spark.createDataFrame([*words.items()], "word string, n long").where("length(word) > 6")
    one, many = (sorted(map(tuple, spelling.near_words(table, cell=c, sample=s).collect())) for c, s in ((10**6, 10**6), (40, 300)))
    assert one == many and len(one) > 100
    assert len(spelling.cell_trees(table, 40, 300)[7].nodes) > 3


def test_counts_of_words(rows):
    texts = ["Straße STRASSE straße", None, "", "x÷y É é don't 12a", "a" * 200_000]
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert {r.word: r.n for r in spelling.count_words(rows(*enumerate(texts))).collect()} == expected
    assert spelling.spelling_variants(spelling.count_words(rows((1, "a")).where("false"))).isEmpty()
