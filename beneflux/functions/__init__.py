"""Column-expression building blocks (JVM-side, codegen-friendly)."""

from beneflux.functions.dates import format_report_date, normalize_period, parse_period, repair_date
from beneflux.functions.money import clean_money, format_brl, repair_scale, round_cents
from beneflux.functions.states import STATES, state_code_from_name, state_tokens, uf_state_name
from beneflux.functions.text import (
    blank_to_null,
    canonical_id,
    canonical_tax_id,
    collapse_spaces,
    contains_any,
    normalize_key,
    strip_upper,
    ustrip,
)

__all__ = [
    "STATES",
    "blank_to_null",
    "canonical_id",
    "canonical_tax_id",
    "clean_money",
    "collapse_spaces",
    "contains_any",
    "format_brl",
    "format_report_date",
    "normalize_key",
    "normalize_period",
    "parse_period",
    "repair_date",
    "repair_scale",
    "round_cents",
    "state_code_from_name",
    "state_tokens",
    "strip_upper",
    "uf_state_name",
    "ustrip",
]
