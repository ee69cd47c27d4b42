"""Fragments for the DuckDB statements that restate some queries as plain SQL.

The statements (``*_SQL`` constants beside each query) run over the input
tables registered as views under their own names; they are used to test the
Spark jobs against an independent engine.
"""

from __future__ import annotations

from beneflux.functions.text import whitespace_class

# Unicode white space as an RE2/Java character class.
WS = whitespace_class()


def trim_ws(expr: str) -> str:
    """Trim Unicode white space at both ends."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def canon_id(expr: str) -> str:
    """Canonical employee number: trimmed, one trailing '.0' removed, '' -> NULL."""
    t = f"regexp_replace({trim_ws(expr)}, '\\.0$', '')"
    return f"nullif({t}, '')"


def canon_tax(expr: str) -> str:
    """Tax id without '.', '/', '-', left-padded with zeros to 14 characters."""
    d = f"regexp_replace({trim_ws(expr)}, '[./-]', '', 'g')"
    return f"(CASE WHEN length({d}) < 14 THEN lpad({d}, 14, '0') ELSE {d} END)"


def norm_key(expr: str) -> str:
    """Accent-, case- and spacing-insensitive key ('' for NULL)."""
    return f"coalesce(regexp_replace(strip_accents(upper({trim_ws(expr)})), '{WS}+', ' ', 'g'), '')"


def earliest_headers(columns: str = "*") -> str:
    """Headers deduplicated to the earliest arrival per access key."""
    return (
        f"(SELECT {columns} FROM (SELECT *, row_number() OVER "
        "(PARTITION BY access_key ORDER BY received_at) AS _rn FROM invoices) WHERE _rn = 1)"
    )
