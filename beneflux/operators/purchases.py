"""Checks on who buys what from whom, over invoice headers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beneflux.functions.text import canonical_tax_id, ustrip
from beneflux.operators.invoices import earliest_headers


def split_purchases(invoices: DataFrame, limit: Decimal, days: int = 7) -> DataFrame:
    """Buyers and issuers whose invoices each stay below a limit but pass it together within some days.

    Purchases above the limit need a tender, and splitting one avoids it.  A
    window is ``days`` calendar days from a day with an invoice of the pair.
    Returns a row for each pair with a window above the limit: how many there
    are, and the first day, the invoices and the total of the one with the
    greatest sum (the earliest of equal ones).  Invoices that reach the limit
    alone, and those without a day, a total or a buyer, don't count.

    Invoices are summed by day before pairs are put in order, so that a pair
    has at most one row a day, however much it buys.
    """
    heads = earliest_headers(invoices, "issued_at", "invoice_total", "recipient_tax_id", "issuer_tax_id")
    below = heads.where((F.col("invoice_total") < limit) & F.col("issued_at").isNotNull())
    by_day = (
        below.where(ustrip("recipient_tax_id") != "")
        .groupBy(canonical_tax_id("recipient_tax_id").alias("recipient_tax_id"), "issuer_tax_id", F.to_date("issued_at").alias("first_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("invoice_total").alias("value"))
    )
    ahead = Window.partitionBy("recipient_tax_id", "issuer_tax_id").orderBy(F.unix_date("first_day")).rangeBetween(0, days - 1)
    windows = by_day.withColumns({"invoices": F.sum("n").over(ahead), "total": F.sum("value").over(ahead).cast("decimal(28,2)")})
    best = F.max_by(F.struct("first_day", "invoices", "total"), F.struct("total", -F.unix_date("first_day")))
    return (
        windows.where(F.col("total") > limit)
        .groupBy("recipient_tax_id", "issuer_tax_id")
        .agg(F.count(F.lit(1)).alias("windows"), best.alias("b"))
        .select("recipient_tax_id", "issuer_tax_id", "windows", "b.first_day", "b.invoices", "b.total")
    )
