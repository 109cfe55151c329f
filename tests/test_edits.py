"""Edge cases of flattening, nesting, deletions and merges on small catalogs."""

from __future__ import annotations

import json

import pytest

from catalogflow.functions import jsondoc
from catalogflow.operators import catalog


def _docs(df) -> dict[tuple[str, str], dict]:
    out = {}
    for r in catalog.nest_entries(df).collect():
        out[(r.lang, r.file_name)] = json.loads(r.json, object_pairs_hook=lambda p: dict(p))
    return out


def _deleted(spark, rows):
    return spark.createDataFrame(rows, "file_name string, path array<string>")


def _cands(spark, rows):
    return spark.createDataFrame(rows, "lang string, file_name string, key string, value string")


def test_number_text():
    assert jsondoc.number_text(1.0) == "1"
    assert jsondoc.number_text(27.97) == "27.97"
    assert jsondoc.number_text(1e21) == "1e+21"
    assert jsondoc.number_text(1.5e-7) == "1.5e-7"
    assert jsondoc.number_text(12345678901234567890) == "12345678901234567890"
