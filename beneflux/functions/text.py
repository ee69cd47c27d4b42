"""Text cleaning as Spark column expressions.

Everything here returns a ``Column`` built from JVM-side functions
(``regexp_replace``, ``translate``, ``upper``...), so it stays inside
whole-stage code generation and never ships rows to Python.

Hand-typed spreadsheet text needs three kinds of cleaning:

* ``ustrip`` trims *Unicode* white space (tab, NBSP, line breaks...), which
  Spark's ``trim`` leaves in place.
* ``canonical_id`` turns an employee number typed as text into one join key.
* ``normalize_key`` builds accent-, case- and spacing-insensitive keys.
"""

from __future__ import annotations

import functools
import json
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ranges_to_class(code_points: list[int]) -> str:
    """Render sorted code points as a Java regex character class body."""
    parts: list[str] = []
    start = prev = None
    for cp in code_points:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append(_class_range(start, prev))
            start = prev = cp
    if start is not None:
        parts.append(_class_range(start, prev))
    return "".join(parts)


def _class_range(lo: int, hi: int) -> str:
    if lo == hi:
        return f"\\x{{{lo:X}}}"
    return f"\\x{{{lo:X}}}-\\x{{{hi:X}}}"


@functools.lru_cache(maxsize=None)
def whitespace_chars() -> str:
    """Every character ``str.isspace`` treats as white space (tab, NBSP, line breaks...)."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


@functools.lru_cache(maxsize=None)
def whitespace_class() -> str:
    """The same white space as a regex character class."""
    return "[" + _ranges_to_class([ord(c) for c in whitespace_chars()]) + "]"


@functools.lru_cache(maxsize=None)
def fold_table() -> tuple[str, str]:
    """``translate`` arguments that NFKD-fold characters and drop combining marks.

    For every code point whose compatibility decomposition, once combining
    marks are dropped, is exactly one other character, map it to that
    character ('Á' -> 'A', 'º' -> 'o', full-width 'Ａ' -> 'A').  Every code
    point with a non-zero canonical combining class comes last with no
    replacement, which ``translate`` treats as a deletion.  Code points that
    expand to several characters are those of ``expansions``.  A single ``translate`` is a hash lookup per
    character, far cheaper than matching a large regex class.
    """
    src: list[str] = []
    dst: list[str] = []
    marks: list[str] = []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(folded) == 1 and folded != ch:
            src.append(ch)
            dst.append(folded)
    return "".join(src) + "".join(marks), "".join(dst)


@functools.lru_cache(maxsize=None)
def expansions() -> str:
    """Characters that NFKD writes as several ('ﬁ', '½', '⑩', '㎡', '㈱'), as a JSON object.

    Korean syllables, over ten thousand, stay whole.
    """
    found = {}
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xAC00 <= cp <= 0xD7A3 or 0xD800 <= cp <= 0xDFFF:
            continue
        folded = "".join(c for c in unicodedata.normalize("NFKD", chr(cp)) if not unicodedata.combining(c))
        if len(folded) > 1:
            found[chr(cp)] = folded
    return json.dumps(found, ensure_ascii=False)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (Python ``str.strip`` semantics).

    ``trim`` with an explicit character set checks only the characters at
    the two ends, unlike a regex, which would test a class at every position.
    """
    return F.trim(_col(c), F.lit(whitespace_chars()))


def collapse_spaces(c: Column | str) -> Column:
    """Replace every run of Unicode white space by one ASCII space.

    White space is first mapped to ' ' with ``translate`` (a hash lookup per
    character), then runs of spaces are collapsed with a plain pattern.
    """
    ws = whitespace_chars()
    return F.regexp_replace(F.translate(_col(c), ws, " " * len(ws)), "  +", " ")


def strip_upper(c: Column | str) -> Column:
    """Trimmed and upper-cased text; the raw lookup key of the sheets."""
    return F.upper(ustrip(c))


def fold_accents(c: Column | str) -> Column:
    """NFKD-fold characters and drop combining marks.

    Most text is ASCII after the one-to-one folding; only where it isn't are
    characters looked up that become several.
    """
    folded = F.translate(_col(c), *fold_table())
    several = F.from_json(F.lit(expansions()), "map<string,string>")
    whole = F.array_join(F.transform(F.split(folded, ""), lambda x: F.coalesce(F.try_element_at(several, x), x)), "")
    return F.when(F.octet_length(folded) == F.length(folded), folded).otherwise(whole)


def normalize_key(c: Column | str) -> Column:
    """Accent-, case- and spacing-insensitive key; null becomes ''.

    strip -> upper -> NFKD fold -> drop combining marks -> collapse white
    space runs to one space.  Punctuation is kept.  Upper-casing comes before
    folding, so 'nº' gives 'No'.
    """
    return F.coalesce(collapse_spaces(fold_accents(strip_upper(c))), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty text as null."""
    t = ustrip(c)
    return F.when(t != "", t)


def canonical_id(c: Column | str) -> Column:
    """Canonical employee number: trimmed, one trailing '.0' removed, '' -> null."""
    t = F.regexp_replace(ustrip(c), r"\.0\z", "")
    return F.when(t != "", t)


def canonical_tax_id(c: Column | str) -> Column:
    """Company tax id without punctuation, left-padded with zeros to 14 characters."""
    digits = F.regexp_replace(ustrip(c), r"[./\-]", "")
    return F.when(F.length(digits) < 14, F.lpad(digits, 14, "0")).otherwise(digits)


def contains_any(c: Column | str, terms: tuple[str, ...]) -> Column:
    """Null-safe test that the lower-cased text contains any of ``terms``."""
    low = F.lower(_col(c))
    hit = F.lit(False)
    for term in terms:
        hit = hit | F.coalesce(F.instr(low, term) > 0, F.lit(False))
    return hit
