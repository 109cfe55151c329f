"""All addresses, numbers and names here are made up for the tests."""

import re

from catalogflow.llm import personal_data as pd
from tests.conftest import data_dir

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in twice) % 10 == 0


def brute(text):
    out = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((m.start(), rank, m.end(), kind, m[0]))
    return sorted(out)


def base(docs):
    return sorted(((r.doc_id, [tuple(s) for s in r.base]) for r in pd.personal_data(docs).collect()), key=str)


def test_odd_rows(rows):
    texts = [
        None, "", "a.b@c.de", "x@y.z_a@b.c@d.e +1 (216) 555-5983", "1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.0255", "4111 1111 1111 1111-5", "4111-1111-1111-1111",
        "é😀 me@example.org 😀+44 20 7946 0958.", "++1234567890123", "a" * 50_000 + "@", "9" * 50_000, ("7.7.7.7 q@w.e " * 5_000), "a@b" + ".c" * 20_000, "+1--- (", "@@..@a.b",
    ]
    pairs = [*enumerate(texts), (2, "a.b@c.de"), (None, "a.b@c.de")]
    assert base(rows(*pairs)) == sorted(((i, brute(t)) for i, t in pairs), key=str)
    assert base(rows((1, "a")).where("false")) == []


def test_tables(spark):
    for name in ("odd", "sf0.01"):
        docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
        assert base(docs) == sorted(((r.doc_id, brute(r.text)) for r in docs.select("doc_id", "text").collect()), key=str)


def test_contexts_give_away_unseen_numbers(rows):
    known = [(i, f"The order went out. mail: user{i}@example.org is the writer, item {i}00000 of it") for i in range(30)]
    docs = rows(*known, (50, "mail: user50 at example, mail: user5000[at]example and item 500000"))
    found = {r.doc_id: [s.text for s in r.found] for r in pd.personal_data(docs).collect()}
    assert found.pop(50) == ["user5000[at]example"]
    assert not any(found.values())


def unseen(rows, known, text):
    docs = rows(*[(i, known.format(i=i, n=1000 + i)) for i in range(30)], (50, text))
    return next([s.text for s in r.found] for r in pd.personal_data(docs).collect() if r.doc_id == 50)


def test_unseen_forms_of_each_kind(rows):
    known = "phone: +1 216 555 {n} or mail: user{i}@example.org or host: 10.0.7.{i} there"
    text = "phone: (487) 555-7209 mail: anna@intranet mail: anna[at]example.org host: fe80::1:2 phone: 2 mail: 20300 phone: none"
    assert unseen(rows, known, text) == ["(487) 555-7209", "anna@intranet", "anna[at]example.org", "fe80::1:2"]
    assert unseen(rows, known, "mail: anna@intranet") == ["anna@intranet"]


def test_entities_in_brackets_and_quotes_are_known(rows):
    known = "mail: (user{i}@example.org) or to: <user{i}@example.org> or at: 'user{i}@example.org'"
    assert unseen(rows, known, "mail: anna@intranet to: bert@intranet at: carl@intranet") == ["anna@intranet", "bert@intranet", "carl@intranet"]


def test_wide_padding_keeps_the_context(rows):
    gap = " " * 90
    assert unseen(rows, f"mail:{gap}user{{i}}@example.org", f"mail:{gap}anna@intranet") == ["anna@intranet"]
