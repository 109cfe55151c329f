"""Column expressions for screening and comparing catalog strings.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Patterns use ``\\A`` and ``\\z`` rather than ``^`` and ``$``
because Java's ``$`` also matches before a final newline, and they avoid
lookaround so that the same text works in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty, or only tab, LF, VT, FF, CR, Unicode space separators, U+2028, U+2029
# and U+FEFF. U+200B and U+0085 are deliberately not in the set.
BLANK = r"\A[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*\z"

# A '{{' whose first following '}' is missing or is not doubled.
UNCLOSED = r"\{\{[^}]*(\z|\}(\z|[^}]))"

# A '}}' with no '{' between it and the previous '}' (or the start).
ORPHAN = r"(\A|\})[^{}]*\}\}"

# A well-formed placeholder: '{{', ASCII letters, digits, '_' or '.', '}}'.
TOKEN = r"\{\{[A-Za-z0-9_.]+\}\}"

# Printable ASCII only, at least one character.
PRINTABLE_ASCII = r"\A[\x20-\x7E]+\z"

# Characters of a warning excerpt.
EXCERPT_CHARS = 60

# Shortest plain-ASCII source text that the untranslated check looks at is
# one longer than this.
UNTRANSLATED_MIN_LENGTH = 8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(value: str | Column) -> Column:
    return _col(value).rlike(BLANK)


def has_unclosed(value: str | Column) -> Column:
    return _col(value).rlike(UNCLOSED)


def has_orphan_close(value: str | Column) -> Column:
    return _col(value).rlike(ORPHAN)


def placeholder_tokens(value: str | Column) -> Column:
    """All placeholder tokens in order, repeats included (array<string>)."""
    return F.regexp_extract_all(_col(value), F.lit(TOKEN), 0)


def excerpt(value: str | Column) -> Column:
    """First characters (code points) of a string, for warnings."""
    return F.substring(_col(value), 1, EXCERPT_CHARS)


def missing_tokens(source: str | Column, translated: str | Column) -> Column:
    """Source tokens, in order with repeats, that never occur in the translation.

    Only presence is checked: token order, counts and extra tokens in the
    translation do not matter.
    """
    found = placeholder_tokens(translated)
    return F.filter(placeholder_tokens(source), lambda t: ~F.array_contains(found, t))


def looks_untranslated(source: str | Column, translated: str | Column) -> Column:
    """Translation equal to a longer, plain printable-ASCII source."""
    s = _col(source)
    return (
        (_col(translated) == s)
        & s.rlike(PRINTABLE_ASCII)
        & (F.length(s) > UNTRANSLATED_MIN_LENGTH)
    )


def escape_segment(segment: str | Column) -> Column:
    """Escape ``\\`` and ``.`` inside one member name with a backslash."""
    escaped = F.replace(_col(segment), F.lit("\\"), F.lit("\\\\"))
    return F.replace(escaped, F.lit("."), F.lit("\\."))


def escaped_segments(path: str | Column) -> Column:
    """Each member name of a path, escaped for use in a flat key."""
    return F.transform(_col(path), escape_segment)


def key_of_path(path: str | Column) -> Column:
    """Flat key of a path array: escaped member names joined with '.'."""
    return F.array_join(escaped_segments(path), ".")


def prefix_keys(segments: str | Column, proper: bool = False) -> Column:
    """Keys of a path's prefixes, shortest first, from its escaped segments.

    With ``proper`` the full path is left out (empty for a top-level leaf).
    Pass a column already holding ``escaped_segments`` so that each name is
    escaped once, not once per prefix.
    """
    segs = _col(segments)
    last = F.size(segs) - 1 if proper else F.size(segs)
    return F.when(
        last >= 1,
        F.transform(F.sequence(F.lit(1), last), lambda n: F.array_join(F.slice(segs, 1, n), ".")),
    ).otherwise(F.array().cast("array<string>"))


def strict_prefix_paths(path: str | Column) -> Column:
    """Keys of every proper ancestor of a path (empty for a top-level leaf)."""
    return prefix_keys(escaped_segments(path), proper=True)
