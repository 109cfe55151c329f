"""Strict JSON helpers for catalog documents and backend replies.

These run inside Spark tasks (through Arrow-batched pandas UDFs and
``mapInPandas``) on one document at a time. Spark's own ``parse_json`` accepts
trailing text after the first value, which would let a truncated or doubled
document through, so catalogs and replies are parsed here with the standard
library in strict mode.

Catalog semantics:

* members are kept in document order; a name repeated inside one object keeps
  its later value at its earlier position (what a JavaScript or Python object
  does when a key is assigned twice);
* names are never trimmed or case-folded;
* a flat key joins the path with ``.`` after escaping ``\\`` and ``.`` inside
  each name with a backslash, so a dotted name differs from nesting.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from typing import Any

# Leaf kinds of a flattened catalog, in the vocabulary of the entries tables.
KIND_STRING = "string"
KIND_NUMBER = "number"
KIND_BOOLEAN = "boolean"
KIND_NULL = "null"
KIND_ARRAY = "array"
KIND_EMPTY_OBJECT = "empty_object"


class _Members(dict):
    """A dict that remembers whether any member name was repeated."""

    repeated = False


def _pairs_hook(pairs: list[tuple[str, Any]]) -> _Members:
    obj = _Members()
    repeated = False
    for name, value in pairs:
        if name in obj:
            repeated = True
        obj[name] = value
        if isinstance(value, _Members) and value.repeated:
            repeated = True
    obj.repeated = repeated
    return obj


def _reject_constant(name: str) -> Any:
    raise ValueError(f"not JSON: {name}")


# Every escape in turn, so that an escaped backslash hides none. Half of a
# surrogate pair alone is no character and can't be stored as UTF-8.
_LONE_SURROGATE = re.compile(r"\\(?:u[dD][89abAB]..\\u[dD][c-fC-F]..|u([dD][89a-fA-F]..)|.)", re.DOTALL)


def _replace_lone(escape: re.Match) -> str:
    return "\\ufffd" if escape[1] else escape[0]


class NumberText(str):
    """A number that no int or double of Python holds, as it was written."""


# Python converts no more digits than this, unless told otherwise.
_MAX_DIGITS = 4000


def _parse_int(text: str) -> int | NumberText:
    return int(text) if len(text) <= _MAX_DIGITS else NumberText(text)


def _parse_float(text: str) -> float | NumberText:
    value = float(text)
    return NumberText(text) if math.isinf(value) else value


_DECODER = json.JSONDecoder(object_pairs_hook=_pairs_hook, parse_constant=_reject_constant, parse_int=_parse_int, parse_float=_parse_float)


def _contains_repeat(value: Any) -> bool:
    if isinstance(value, _Members):
        return value.repeated
    if isinstance(value, list):
        return any(_contains_repeat(v) for v in value)
    return False


def parse_object(text: str | None) -> tuple[dict | None, bool | None]:
    """Parse ``text`` as exactly one JSON object.

    Returns ``(object, repeated_name)`` or ``(None, None)`` when the text is
    null, not JSON, has anything but white space after the value, or is not an
    object.
    """
    if text is None:
        return None, None
    try:
        value = _DECODER.decode(_LONE_SURROGATE.sub(_replace_lone, text))
    except (ValueError, RecursionError):
        return None, None
    if not isinstance(value, dict):
        return None, None
    return value, _contains_repeat(value)


def number_text(value: int | float | NumberText) -> str:
    """Shortest decimal text that reads back as the same number; numbers out of range stay as written."""
    if isinstance(value, NumberText):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if value == int(value) and abs(value) < 1e21:
        return str(int(value))
    text = repr(value)
    if "e" in text:
        mantissa, exponent = text.split("e")
        sign = "-" if exponent.startswith("-") else "+"
        text = f"{mantissa}e{sign}{exponent.lstrip('+-').lstrip('0') or '0'}"
    return text


def compact_json(value: Any) -> str:
    """Compact JSON text (no spaces, non-ASCII kept) with shortest numbers."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float, NumberText)):
        return number_text(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(compact_json(v) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(
            json.dumps(k, ensure_ascii=False) + ":" + compact_json(v) for k, v in value.items()
        ) + "}"
    raise TypeError(f"unsupported JSON value {type(value)!r}")


def escape_segment(name: str) -> str:
    """Escape one member name for use inside a flat key."""
    return name.replace("\\", "\\\\").replace(".", "\\.")


def join_key(path: list[str]) -> str:
    return ".".join(escape_segment(p) for p in path)


def classify(value: Any) -> tuple[str, str]:
    """Return ``(kind, value_text)`` for a leaf value."""
    if isinstance(value, NumberText):
        return KIND_NUMBER, str(value)
    if isinstance(value, str):
        return KIND_STRING, value
    if value is None:
        return KIND_NULL, "null"
    if isinstance(value, bool):
        return KIND_BOOLEAN, "true" if value else "false"
    if isinstance(value, (int, float)):
        return KIND_NUMBER, number_text(value)
    if isinstance(value, list):
        return KIND_ARRAY, compact_json(value)
    if isinstance(value, dict) and not value:
        return KIND_EMPTY_OBJECT, "{}"
    raise TypeError(f"not a leaf: {type(value)!r}")


def iter_leaves(obj: dict) -> Iterator[tuple[list[str], str, str]]:
    """Depth-first leaves of a catalog object as ``(path, kind, value)``."""
    stack: list[tuple[list[str], Iterator]] = [([], iter(obj.items()))]
    while stack:
        prefix, members = stack[-1]
        step = next(members, None)
        if step is None:
            stack.pop()
            continue
        name, value = step
        path = prefix + [name]
        if isinstance(value, dict) and value:
            stack.append((path, iter(value.items())))
        else:
            kind, text = classify(value)
            yield path, kind, text


def count_leaves(obj: dict) -> int:
    return sum(1 for _ in iter_leaves(obj))


def nest_leaves(rows: list[tuple[list[str], str, str]]) -> dict:
    """Build one object from ``(path, kind, value)`` rows given in ``ord`` order.

    Members appear in order of the first row beneath them. When one path is a
    prefix of another, the later row wins that position.
    """
    root: dict = {}
    for path, kind, value in rows:
        if not path:
            continue
        node = root
        for name in path[:-1]:
            child = node.get(name)
            if not isinstance(child, dict):
                child = {}
                node[name] = child
            node = child
        if kind == KIND_STRING:
            leaf: Any = value
        elif kind == KIND_EMPTY_OBJECT:
            leaf = {}
        elif kind == KIND_NUMBER:
            leaf = NumberText(value)
        else:
            leaf = _DECODER.decode(value)
        node[path[-1]] = leaf
    return root


def indented_json(value: Any, margin: str = "") -> str:
    """JSON text with two-space indentation, non-ASCII unescaped; ``margin`` is that of the line it starts on."""
    inner = margin + "  "
    if isinstance(value, dict) and value:
        members = [f"{inner}{json.dumps(k, ensure_ascii=False)}: {indented_json(v, inner)}" for k, v in value.items()]
        return "{\n" + ",\n".join(members) + f"\n{margin}}}"
    if isinstance(value, list) and value:
        return "[\n" + ",\n".join(inner + indented_json(v, inner) for v in value) + f"\n{margin}]"
    return compact_json(value)


def render_member(name: str, obj: dict) -> str:
    """One member of a catalog as it stands in the catalog's file."""
    return f"  {json.dumps(name, ensure_ascii=False)}: {indented_json(obj[name], '  ')}"


def reply_candidate(text: str | None) -> str | None:
    """The span from the first ``{`` through the last ``}``, if any."""
    if text is None:
        return None
    start = text.find("{")
    end = text.rfind("}")
    if start < 0 or end < start:
        return None
    return text[start:end + 1]
