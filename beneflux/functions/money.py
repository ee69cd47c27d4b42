"""Money parsing, rescaling and formatting as exact decimal column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from beneflux.functions.text import ustrip

RATE_TYPE = "decimal(18,6)"
AMOUNT_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_money(c: Column | str) -> Column:
    """Parse typed Brazilian money ('R$ 1.234,56') into decimal(18,6); unreadable -> 0.

    Removes 'R$' and NBSP, trims, drops every '.', turns ',' into '.', then
    keeps only digits, '.' and '-'.  Empty, '-', invalid or null text gives 0.
    """
    s = F.regexp_replace(_col(c), "R\\$|\u00a0", "")
    s = ustrip(s)
    s = F.regexp_replace(s, r"\.", "")
    s = F.regexp_replace(s, ",", ".")
    s = F.regexp_replace(s, r"[^0-9.\-]", "")
    return F.coalesce(s.try_cast(RATE_TYPE), F.lit(Decimal(0)).cast(RATE_TYPE))


def repair_scale(amount: Column | str, lo: int = 10, hi: int = 100) -> Column:
    """Divide a positive amount by the first of 1, 10, 100, 1000 that lands it in [lo, hi].

    Tested without division (lo*s <= a <= hi*s), then divided exactly; a value
    no scale fits, or a value <= 0, is returned unchanged.
    """
    a = _col(amount)
    out = None
    for scale in (1, 10, 100, 1000):
        cond = (a > 0) & (a >= F.lit(lo * scale)) & (a <= F.lit(hi * scale))
        val = (a / F.lit(Decimal(scale))).cast(RATE_TYPE) if scale > 1 else a
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out.otherwise(a).cast(RATE_TYPE)


def round_cents(c: Column | str) -> Column:
    """Round half-up to two decimals (decimal arithmetic, not binary floats)."""
    return F.round(_col(c), 2).cast(AMOUNT_TYPE)


def format_brl(c: Column | str) -> Column:
    """Render an amount as 'R$ 1.234,56'; negatives as 'R$ -1.234,56'; null stays null."""
    x = F.round(_col(c).cast("decimal(38,6)"), 2)
    body = F.translate(F.format_number(F.abs(x), 2), ",.", ".,")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(F.lit("R$ "), sign, body))
