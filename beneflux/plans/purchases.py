"""Queries on purchases over one folder of input tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from beneflux.operators import purchases
from beneflux.plans.sqltext import canon_tax, earliest_headers, trim_ws
from beneflux.sources.tables import Tables

TENDER_LIMIT = Decimal("50000.00")


def split_purchases(spark: SparkSession, root: str, limit: Decimal = TENDER_LIMIT, days: int = 7) -> DataFrame:
    """Buyers that may split purchases to avoid a tender."""
    return purchases.split_purchases(Tables(spark, root).invoices, limit, days)


SPLIT_PURCHASES_SQL = f"""
WITH heads AS (
    SELECT {canon_tax("recipient_tax_id")} AS recipient_tax_id, issuer_tax_id, CAST(issued_at AS DATE) AS first_day, invoice_total
    FROM {earliest_headers()}
    WHERE issued_at IS NOT NULL AND invoice_total < {TENDER_LIMIT} AND {trim_ws("recipient_tax_id")} <> ''
), windows AS (
    SELECT a.recipient_tax_id, a.issuer_tax_id, a.first_day, count(*) AS invoices, sum(b.invoice_total) AS total
    FROM (SELECT DISTINCT recipient_tax_id, issuer_tax_id, first_day FROM heads) a
    JOIN heads b ON a.recipient_tax_id = b.recipient_tax_id AND a.issuer_tax_id = b.issuer_tax_id
        AND b.first_day BETWEEN a.first_day AND a.first_day + 6
    GROUP BY ALL HAVING sum(b.invoice_total) > {TENDER_LIMIT}
)
SELECT recipient_tax_id, issuer_tax_id, windows, first_day, invoices, total FROM (
    SELECT *, count(*) OVER pair AS windows, row_number() OVER (pair ORDER BY total DESC, first_day) AS place
    FROM windows WINDOW pair AS (PARTITION BY recipient_tax_id, issuer_tax_id)
) WHERE place = 1
"""
