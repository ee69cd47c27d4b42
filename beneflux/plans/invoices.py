"""Invoice and question-log queries over one folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.operators import invoices as I
from beneflux.operators import runs as R
from beneflux.plans.sqltext import WS, canon_tax, earliest_headers, norm_key, trim_ws
from beneflux.sources.tables import Tables

DEFAULT_PERIOD = "05/2025"


def preview(spark: SparkSession, root: str) -> DataFrame:
    return I.invoice_preview(Tables(spark, root).invoices)


def issuer_invoices(spark: SparkSession, root: str, name: str = "aurora") -> DataFrame:
    heads = I.by_issuer_name(Tables(spark, root).invoices, name)
    return heads.select("access_key", "invoice_number", "issued_at", "issuer_tax_id", "issuer_name", "invoice_total")


def recipient_invoices(spark: SparkSession, root: str, tax_id: str = "20.000.025/0001-01") -> DataFrame:
    heads = I.by_recipient(Tables(spark, root).invoices, tax_id)
    return heads.select("access_key", "invoice_number", "issued_at", "issuer_name", "recipient_tax_id", "invoice_total")


def searched_invoices(
    spark: SparkSession,
    root: str,
    day: dt.date | None = dt.date(2024, 1, 15),
    tax_id: str | None = "90.765.432/0001-07",
    number: int | None = None,
) -> DataFrame:
    return I.search_rows(Tables(spark, root).invoices, day=day, tax_id=tax_id, number=number)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return I.total_by_day(Tables(spark, root).invoices)


def item_counts(spark: SparkSession, root: str) -> DataFrame:
    return I.item_count(Tables(spark, root).invoice_lines)


def item_averages(spark: SparkSession, root: str) -> DataFrame:
    return I.avg_item_value(Tables(spark, root).invoice_lines)


def products(spark: SparkSession, root: str) -> DataFrame:
    return I.product_summary(Tables(spark, root).invoice_lines)


def issuer_days(spark: SparkSession, root: str) -> DataFrame:
    return I.issuer_day_summary(Tables(spark, root).invoices)


def money_texts(spark: SparkSession, root: str) -> DataFrame:
    return I.money_texts(Tables(spark, root).invoices)


def question_routes(spark: SparkSession, root: str) -> DataFrame:
    return I.route_questions(Tables(spark, root).question_log).select(
        "question_id", F.col("header_score").cast("int"), F.col("item_score").cast("int"), "route"
    )


def route_load(spark: SparkSession, root: str) -> DataFrame:
    return I.route_summary(I.route_questions(Tables(spark, root).question_log))


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared invoice totals against their distinct lines, for every access key in either table."""
    t = Tables(spark, root)
    return I.reconcile(t.invoices, t.invoice_lines)


def issuer_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices of each issuer against those of all others, per product and unit."""
    return I.compare_issuer_prices(Tables(spark, root).invoice_lines)


def number_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers to all logged questions that name an invoice number."""
    t = Tables(spark, root)
    return I.answer_number_questions(t.question_log, t.invoices, t.invoice_lines)


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_results(Tables(spark, root).report_runs)


def run_periods(spark: SparkSession, root: str) -> DataFrame:
    return R.tag_periods(Tables(spark, root).report_runs)


def typed_periods(spark: SparkSession, root: str, default: str = DEFAULT_PERIOD) -> DataFrame:
    return R.normalized_periods(Tables(spark, root).report_runs, default)


# -- the same queries as DuckDB SQL over the input tables ---------------------------------

HEADER_COLUMNS_SQL = (
    "access_key, invoice_number, series, issued_at, received_at, issuer_tax_id, issuer_name, "
    "recipient_tax_id, recipient_name, recipient_uf, operation_nature, invoice_total"
)

# Header rows without their access key.
INVOICE_PREVIEW_SQL = (
    "SELECT invoice_number, series, issued_at, received_at, issuer_tax_id, issuer_name, recipient_tax_id, "
    "recipient_name, recipient_uf, operation_nature, invoice_total FROM invoices"
)

# Per issue day over headers deduplicated to their earliest arrival.
INVOICE_TOTAL_BY_DAY_SQL = f"""
SELECT CAST(issued_at AS DATE) AS issue_date,
       count(*) AS invoices,
       CAST(coalesce(sum(invoice_total), 0) AS DECIMAL(28,2)) AS total
FROM {earliest_headers()}
WHERE issued_at IS NOT NULL
GROUP BY 1
"""

# Distinct item numbers per invoice.
INVOICE_ITEM_COUNT_SQL = """
SELECT access_key, invoice_number, count(DISTINCT item_number) AS items
FROM invoice_lines GROUP BY access_key, invoice_number
"""

# Distinct lines per invoice, their exact total and the mean line total.
INVOICE_AVG_ITEM_VALUE_SQL = """
WITH l AS (
    SELECT access_key, invoice_number, item_number, max(item_total) AS item_total
    FROM invoice_lines GROUP BY access_key, invoice_number, item_number
)
SELECT access_key, invoice_number, count(*) AS items,
       CAST(sum(item_total) AS DECIMAL(28,2)) AS total,
       CAST(CAST(sum(item_total) AS DECIMAL(28,2)) AS DOUBLE) / count(*) AS avg_item_total
FROM l GROUP BY access_key, invoice_number
"""

# Lines, invoices, quantity and value per trimmed, upper-cased description.
INVOICE_SUMMARY_SQL = f"""
WITH l AS (
    SELECT DISTINCT ON (access_key, item_number) access_key, item_number, description, quantity, item_total
    FROM invoice_lines
)
SELECT upper({trim_ws("description")}) AS product, count(*) AS lines, count(DISTINCT access_key) AS invoices,
       CAST(sum(quantity) AS DECIMAL(38,4)) AS quantity, CAST(sum(item_total) AS DECIMAL(38,2)) AS value
FROM l GROUP BY 1
"""

# Per issuer and issue day over deduplicated headers.
ISSUER_INVOICE_SUMMARY_SQL = f"""
SELECT issuer_tax_id, CAST(issued_at AS DATE) AS issue_date, count(*) AS invoices,
       CAST(coalesce(sum(invoice_total), 0) AS DECIMAL(28,2)) AS total,
       CASE WHEN count(invoice_total) > 0
            THEN CAST(CAST(sum(invoice_total) AS DECIMAL(28,2)) AS DOUBLE) / count(invoice_total) END AS avg_total
FROM {earliest_headers()}
WHERE issued_at IS NOT NULL
GROUP BY 1, 2
"""

# Totals rendered as Brazilian currency.
FORMAT_MONEY_SQL = f"""
SELECT access_key, invoice_total,
       CASE WHEN invoice_total IS NULL THEN NULL
            ELSE 'R$ ' || CASE WHEN round(invoice_total, 2) < 0 THEN '-' ELSE '' END
                 || translate(format('{{:,.2f}}', abs(round(invoice_total, 2))), ',.', '.,') END AS total_text
FROM {earliest_headers()}
"""

# Deduplicated headers issued by a company whose name contains 'aurora'.
INVOICES_BY_ISSUER_SQL = f"""
SELECT access_key, invoice_number, issued_at, issuer_tax_id, issuer_name, invoice_total
FROM {earliest_headers()}
WHERE issuer_name IS NOT NULL AND contains({norm_key("issuer_name")}, {norm_key("'aurora'")})
"""

# Deduplicated headers issued to tax id 20.000.025/0001-01 in any typed form.
INVOICES_BY_RECIPIENT_SQL = f"""
SELECT access_key, invoice_number, issued_at, issuer_name, {canon_tax("recipient_tax_id")} AS recipient_tax_id,
       invoice_total
FROM {earliest_headers()}
WHERE {canon_tax("recipient_tax_id")} = {canon_tax("'20.000.025/0001-01'")}
"""

# Headers issued on 2024-01-15 to or by tax id 90.765.432/0001-07.
SEARCH_INVOICE_ROWS_SQL = f"""
SELECT {HEADER_COLUMNS_SQL} FROM invoices
WHERE issued_at >= TIMESTAMP '2024-01-15 00:00:00' AND issued_at < TIMESTAMP '2024-01-16 00:00:00'
  AND ({canon_tax("recipient_tax_id")} = '90765432000107' OR {canon_tax("issuer_tax_id")} = '90765432000107')
"""

# The header table kept once per access key, earliest arrival.
DEDUPLICATED_HEADERS_SQL = f"SELECT {HEADER_COLUMNS_SQL} FROM {earliest_headers()}"

_SCORES = """
    SELECT question_id, session_id, asked_at,
           CAST(coalesce(contains(t, 'valor total')::INT, 0) + coalesce(contains(t, 'nota fiscal')::INT, 0)
              + coalesce(contains(t, 'fornecedor')::INT, 0) + coalesce(contains(t, 'data')::INT, 0)
              + coalesce(contains(t, 'valor da nota')::INT, 0) + coalesce(contains(t, 'total das notas')::INT, 0)
                AS INTEGER) AS header_score,
           CAST(coalesce(contains(t, 'produto')::INT, 0) + coalesce(contains(t, 'item')::INT, 0)
              + coalesce(contains(t, 'quantidade')::INT, 0) + coalesce(contains(t, 'preço unitário')::INT, 0)
              + coalesce(contains(t, 'categoria')::INT, 0) + coalesce(contains(t, 'descrição')::INT, 0)
              + coalesce(contains(t, 'itens')::INT, 0) AS INTEGER) AS item_score
    FROM (SELECT DISTINCT question_id, session_id, asked_at, lower(question) AS t FROM question_log)
"""

# Keyword scores and route of each distinct question.
CLASSIFY_BY_KEYWORDS_SQL = f"""
SELECT question_id, header_score, item_score,
       CASE WHEN item_score > header_score THEN 'itens' ELSE 'cabecalho' END AS route
FROM ({_SCORES})
"""

# Daily question load per route.
QUESTION_ROUTE_SUMMARY_SQL = f"""
SELECT CAST(asked_at AS DATE) AS ask_date, route, count(DISTINCT question_id) AS questions,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN header_score = item_score THEN question_id END) AS ties
FROM (SELECT *, CASE WHEN item_score > header_score THEN 'itens' ELSE 'cabecalho' END AS route FROM ({_SCORES}))
GROUP BY 1, 2
"""

_NAME = "regexp_extract(result_path, '([^/]*)$', 1)"
_NAME_PERIOD = (
    f"CASE WHEN regexp_full_match({_NAME}, 'RESULTADO_VR_MENSAL_[0-9]{{2}}_[0-9]{{4}}\\.csv') "
    f"THEN substr({_NAME}, 21, 2) || '/' || substr({_NAME}, 24, 4) END"
)

# Reporting month of each result file from its name, else its modification time.
TAG_PERIOD_FROM_PATH_SQL = f"""
SELECT run_id, result_path, coalesce({_NAME_PERIOD}, strftime(modified_at, '%m/%Y')) AS period,
       CASE WHEN {_NAME_PERIOD} IS NOT NULL THEN 'name' ELSE 'mtime' END AS source
FROM report_runs
"""

# Newest result file per folder (ties: greater path).
LATEST_RESULT_SQL = f"""
SELECT folder, run_id, result_path, modified_at, period FROM (
    SELECT regexp_extract(result_path, '^(.*)/[^/]*$', 1) AS folder, run_id, result_path, modified_at,
           coalesce({_NAME_PERIOD}, strftime(modified_at, '%m/%Y')) AS period,
           row_number() OVER (PARTITION BY regexp_extract(result_path, '^(.*)/[^/]*$', 1)
                              ORDER BY modified_at DESC, result_path DESC) AS rn
    FROM report_runs
    WHERE starts_with({_NAME}, 'RESULTADO_VR_MENSAL_') AND ends_with(lower({_NAME}), '.csv')
) WHERE rn = 1
"""

_T = trim_ws("period_text")
_MONTH_FIRST = f"split_part(regexp_replace({_T}, '[-.]', '/', 'g'), '/', 1)"
_PERIOD = f"""CASE
    WHEN regexp_full_match({_T}, '[0-9]{{4}}[-/][0-9]{{2}}') AND CAST(substr({_T}, 6, 2) AS INTEGER) BETWEEN 1 AND 12
        THEN substr({_T}, 6, 2) || '/' || substr({_T}, 1, 4)
    WHEN regexp_full_match({_T}, '[0-9]{{1,2}}[-/.][0-9]{{4}}') AND CAST({_MONTH_FIRST} AS INTEGER) BETWEEN 1 AND 12
        THEN lpad(CAST(CAST({_MONTH_FIRST} AS INTEGER) AS VARCHAR), 2, '0') || '/' || right({_T}, 4)
    WHEN regexp_full_match({_T}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({_T}, '%Y-%m-%d') IS NOT NULL
        THEN strftime(try_strptime({_T}, '%Y-%m-%d'), '%m/%Y')
    WHEN regexp_full_match({_T}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({_T}, '%d/%m/%Y') IS NOT NULL
        THEN strftime(try_strptime({_T}, '%d/%m/%Y'), '%m/%Y')
END"""

# Typed reporting months as MM/YYYY with the default 05/2025.
NORMALIZE_PERIODS_SQL = f"""
SELECT run_id, period_text, coalesce({_PERIOD}, '05/2025') AS period, ({_PERIOD}) IS NOT NULL AS valid
FROM report_runs
"""

# Declared totals against distinct line sums per access key.
INVOICE_RECONCILIATION_SQL = f"""
WITH h AS {earliest_headers("access_key, issuer_tax_id, issued_at, invoice_total")},
l AS (
    SELECT access_key, count(*) AS lines, CAST(sum(item_total) AS DECIMAL(28,2)) AS line_total
    FROM (SELECT access_key, item_number, max(item_total) AS item_total FROM invoice_lines GROUP BY 1, 2)
    GROUP BY access_key
)
SELECT coalesce(h.access_key, l.access_key) AS access_key, h.issuer_tax_id, CAST(h.issued_at AS DATE) AS issue_date,
       h.invoice_total, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, l.line_total,
       CAST(h.invoice_total - l.line_total AS DECIMAL(28,2)) AS difference,
       CASE WHEN h.access_key IS NULL THEN 'no_header' WHEN l.access_key IS NULL THEN 'no_lines'
            WHEN h.invoice_total IS NULL THEN 'no_total'
            WHEN h.invoice_total - l.line_total = 0 THEN 'matched' ELSE 'differs' END AS status
FROM h FULL OUTER JOIN l ON h.access_key = l.access_key
"""


# Price of each issuer for a product and unit, against all other issuers.
ISSUER_PRICES_SQL = f"""
WITH own AS (
  SELECT upper({trim_ws("description")}) AS product, unit, issuer_tax_id, count(*) AS lines, sum(item_total) AS v, sum(quantity) AS q
  FROM (SELECT DISTINCT access_key, item_number, description, unit, issuer_tax_id, item_total, quantity FROM invoice_lines)
  WHERE description IS NOT NULL GROUP BY ALL),
both_sides AS (
  SELECT a.*, count(b.lines) AS other_issuers, sum(b.v) AS ov, sum(b.q) AS oq
  FROM own a LEFT JOIN own b ON a.product = b.product AND a.unit = b.unit AND a.issuer_tax_id <> b.issuer_tax_id GROUP BY ALL),
priced AS (
  SELECT product, unit, issuer_tax_id, lines, v::DOUBLE / nullif(q::DOUBLE, 0) AS price, other_issuers,
         ov::DOUBLE / nullif(oq::DOUBLE, 0) AS other_price FROM both_sides)
SELECT *, price / nullif(other_price, 0) AS ratio FROM priced
"""

# Invoices and items of each invoice number that a question names.
NUMBER_ANSWERS_SQL = f"""
WITH asked AS (
  SELECT DISTINCT question_id, try_cast(n AS BIGINT) AS asked_number FROM (
    SELECT question_id, regexp_extract(question, '(?i)(?:^|[^\\pL\\pN_])(?:nota(?:{WS}+fiscal)?|nf){WS}+(?:n(?:u\\x{{301}}?|ú)mero{WS}+)?([0-9]+)', 1) AS n
    FROM question_log) WHERE length(n) BETWEEN 1 AND 18),
h AS (SELECT invoice_number, count(*) AS invoices, sum(invoice_total)::DECIMAL(28,2) AS total FROM {earliest_headers()} GROUP BY 1),
i AS (SELECT invoice_number, count(*) AS items, avg(item_total) AS avg_item_total
      FROM (SELECT DISTINCT invoice_number, access_key, item_number, item_total FROM invoice_lines) GROUP BY 1)
SELECT question_id, asked_number, coalesce(invoices, 0) AS invoices, total, coalesce(items, 0) AS items, avg_item_total
FROM asked LEFT JOIN h ON h.invoice_number = asked_number LEFT JOIN i ON i.invoice_number = asked_number
"""
