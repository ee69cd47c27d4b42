"""Brazilian state codes (UF) and their unaccented, upper-case names.

The lookup is a literal ``MapType`` expression, so resolving a code or a
name is a codegen'd map probe inside the projection: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beneflux.functions.text import normalize_key, strip_upper

# The 27 federative units: two-letter code and unaccented upper-case name.
STATES: tuple[tuple[str, str], ...] = (
    ("AC", "ACRE"),
    ("AL", "ALAGOAS"),
    ("AP", "AMAPA"),
    ("AM", "AMAZONAS"),
    ("BA", "BAHIA"),
    ("CE", "CEARA"),
    ("DF", "DISTRITO FEDERAL"),
    ("ES", "ESPIRITO SANTO"),
    ("GO", "GOIAS"),
    ("MA", "MARANHAO"),
    ("MT", "MATO GROSSO"),
    ("MS", "MATO GROSSO DO SUL"),
    ("MG", "MINAS GERAIS"),
    ("PA", "PARA"),
    ("PB", "PARAIBA"),
    ("PR", "PARANA"),
    ("PE", "PERNAMBUCO"),
    ("PI", "PIAUI"),
    ("RJ", "RIO DE JANEIRO"),
    ("RN", "RIO GRANDE DO NORTE"),
    ("RS", "RIO GRANDE DO SUL"),
    ("RO", "RONDONIA"),
    ("RR", "RORAIMA"),
    ("SC", "SANTA CATARINA"),
    ("SP", "SAO PAULO"),
    ("SE", "SERGIPE"),
    ("TO", "TOCANTINS"),
)

CODE_TO_NAME: dict[str, str] = dict(STATES)
NAME_TO_CODE: dict[str, str] = {name: code for code, name in STATES}


def _literal_map(pairs: dict[str, str]) -> Column:
    args: list[Column] = []
    for k, v in pairs.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def state_name_of(code: Column) -> Column:
    """Unaccented state name for a trimmed, upper-cased code; null otherwise."""
    return F.try_element_at(_literal_map(CODE_TO_NAME), code)


def state_code_of(name_key: Column) -> Column:
    """State code for a normalized state name; null otherwise."""
    return F.try_element_at(_literal_map(NAME_TO_CODE), name_key)


def uf_state_name(uf: Column | str) -> Column:
    """Name for ``uf`` trimmed and upper-cased when it is one of the 27 codes."""
    return state_name_of(strip_upper(uf))


def state_code_from_name(state: Column | str) -> Column:
    """Code whose name equals ``normalize_key(state)``; null input gives null."""
    col = F.col(state) if isinstance(state, str) else state
    return F.when(col.isNotNull(), state_code_of(normalize_key(col)))


# Words are split at runs of characters that are not letters, digits or '_'.
TOKEN_SPLIT = r"[^\p{L}\p{N}_]+"


def state_tokens(union_name: Column | str) -> Column:
    """Standalone two-letter state codes inside the upper-cased text, in order.

    'SEÇÃO PAÍS SP - RJ' -> [SP, RJ]; null -> [].
    """
    col = F.col(union_name) if isinstance(union_name, str) else union_name
    words = F.split(strip_upper(col), TOKEN_SPLIT)
    codes = F.array(*[F.lit(code) for code, _ in STATES])
    toks = F.filter(words, lambda w: (F.length(w) == 2) & F.array_contains(codes, w))
    return F.coalesce(toks, F.array().cast("array<string>"))


def is_state_code(c: Column) -> Column:
    return c.isin(*CODE_TO_NAME.keys())

