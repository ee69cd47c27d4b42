"""Invoice filters, lookups and aggregates.

Headers can be delivered more than once; ``earliest_headers`` keeps one row
per access key (the earliest ``received_at``) with a ``min_by`` aggregate,
which Spark computes partially on each partition before the shuffle.
Filters on stored columns (issue day, invoice number) are written as plain
range/equality predicates so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beneflux.functions.money import format_brl
from beneflux.functions.text import canonical_tax_id, normalize_key, ustrip

HEADER_COLUMNS = (
    "access_key",
    "invoice_number",
    "series",
    "issued_at",
    "received_at",
    "issuer_tax_id",
    "issuer_name",
    "recipient_tax_id",
    "recipient_name",
    "recipient_uf",
    "operation_nature",
    "invoice_total",
)


def earliest_headers(invoices: DataFrame, *columns: str) -> DataFrame:
    """One header per access key: the row with the earliest arrival.

    With ``columns``, only the key and these are read and returned, each by an
    aggregate of its own: values of fixed width then need no sort.
    """
    if columns:
        firsts = [F.min_by(c, "received_at").alias(c) for c in columns if c != "access_key"]
        return invoices.groupBy("access_key").agg(*firsts).select(*columns)
    wanted = [c for c in invoices.columns if c != "access_key"]
    first = invoices.groupBy("access_key").agg(F.min_by(F.struct(*wanted), "received_at").alias("_h"))
    return first.select("access_key", *[F.col(f"_h.{c}").alias(c) for c in wanted]).select(*invoices.columns)


def _matching_headers(invoices: DataFrame, hit: Column) -> DataFrame:
    """Earliest headers that match; only keys with a matching row are deduplicated.

    The condition is applied again afterwards, as re-deliveries can differ.
    """
    keys = invoices.where(hit).select("access_key").distinct()
    return earliest_headers(invoices.join(keys, "access_key", "left_semi")).where(hit)


def invoice_preview(invoices: DataFrame) -> DataFrame:
    """Every header row without its access key."""
    return invoices.drop("access_key")


def by_issuer_name(invoices: DataFrame, name: str) -> DataFrame:
    """Distinct invoices whose issuer name contains ``name`` (case, accents, spacing ignored)."""
    needle = normalize_key(F.lit(name))
    hit = F.col("issuer_name").isNotNull() & (F.instr(normalize_key("issuer_name"), needle) > 0)
    return _matching_headers(invoices, hit)


def by_recipient(invoices: DataFrame, tax_id: str) -> DataFrame:
    """Distinct invoices issued to ``tax_id``; punctuation, padding and lost zeros ignored."""
    canon = canonical_tax_id("recipient_tax_id")
    heads = _matching_headers(invoices, canon == canonical_tax_id(F.lit(tax_id)))
    return heads.withColumn("recipient_tax_id", canon)


def search_rows(
    invoices: DataFrame,
    day: dt.date | None = None,
    tax_id: str | None = None,
    number: int | None = None,
    text: str | None = None,
    text_columns: tuple[str, ...] = ("issuer_name", "recipient_name"),
) -> DataFrame:
    """Rows matching every given parameter; no parameter keeps every row.

    The day is a half-open timestamp range on ``issued_at`` so the Parquet
    scan can skip row groups; the tax id matches recipient or issuer; the
    text matches any of ``text_columns`` ignoring case, accents and spacing
    (use ``("description",)`` on the line table).
    """
    cond: Column = F.lit(True)
    if text is not None:
        needle = normalize_key(F.lit(text))
        cond = cond & F.coalesce(
            reduce(lambda a, b: a | b, [F.instr(normalize_key(c), needle) > 0 for c in text_columns]), F.lit(False)
        )
    if day is not None:
        start, end = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (day, day + dt.timedelta(days=1)))
        cond = cond & (F.col("issued_at") >= start) & (F.col("issued_at") < end)
    if number is not None:
        cond = cond & (F.col("invoice_number") == F.lit(number))
    if tax_id is not None:
        canon = canonical_tax_id(F.lit(tax_id))
        cond = cond & F.coalesce(
            (canonical_tax_id("recipient_tax_id") == canon) | (canonical_tax_id("issuer_tax_id") == canon),
            F.lit(False),
        )
    return invoices.where(cond)


def total_by_day(invoices: DataFrame) -> DataFrame:
    """Per issue day: distinct invoices and the exact sum of their totals."""
    heads = earliest_headers(invoices, "access_key", "issued_at", "invoice_total").where(F.col("issued_at").isNotNull())
    return heads.groupBy(F.to_date("issued_at").alias("issue_date")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("invoice_total"), F.lit(0)).cast("decimal(28,2)").alias("total"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (access_key, item_number); exact repeats collapse."""
    return lines.dropDuplicates(["access_key", "item_number"])


def item_count(lines: DataFrame) -> DataFrame:
    """Distinct item numbers per invoice found in the lines, header or not."""
    return lines.groupBy("access_key", "invoice_number").agg(F.count_distinct("item_number").alias("items"))


def avg_item_value(lines: DataFrame) -> DataFrame:
    """Per invoice: distinct lines, their exact total and the unweighted mean line total."""
    per_line = lines.groupBy("access_key", "invoice_number", "item_number").agg(F.max("item_total").alias("item_total"))
    agg = per_line.groupBy("access_key", "invoice_number").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("item_total").cast("decimal(28,2)").alias("total"),
    )
    return agg.withColumn("avg_item_total", F.col("total").cast("double") / F.col("items"))


def product_summary(lines: DataFrame) -> DataFrame:
    """Per product (trimmed, upper-cased description): lines, invoices, quantity, value."""
    per_line = distinct_lines(lines.select("access_key", "item_number", "description", "quantity", "item_total"))
    return per_line.groupBy(F.upper(ustrip("description")).alias("product")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("access_key").alias("invoices"),
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
        F.sum("item_total").cast("decimal(38,2)").alias("value"),
    )


def compare_issuer_prices(lines: DataFrame) -> DataFrame:
    """What each issuer charges for a product and unit, against all other issuers together.

    Lines are summed per issuer first, so the comparison handles one row per
    issuer of a product.  A price is money by quantity; it is null without
    quantity, and so is the ratio without a price of others.
    """
    own = distinct_lines(lines.where(F.col("description").isNotNull())).groupBy(
        F.upper(ustrip("description")).alias("product"), "unit", "issuer_tax_id"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("item_total").alias("_value"), F.sum("quantity").alias("_quantity"))
    every = Window.partitionBy("product", "unit")

    def quotient(a: Column, b: Column) -> Column:
        return F.when(b != 0, a.cast("double") / b.cast("double"))

    def others(column: str) -> Column:
        return F.sum(column).over(every) - F.col(column)

    priced = own.select(
        "product", "unit", "issuer_tax_id", "lines",
        quotient(F.col("_value"), F.col("_quantity")).alias("price"),
        (F.count(F.lit(1)).over(every) - 1).alias("other_issuers"),
        quotient(others("_value"), others("_quantity")).alias("other_price"),
    )
    return priced.withColumn("ratio", quotient(F.col("price"), F.col("other_price")))


# A question's first invoice number: 'nota', 'nota fiscal' or 'NF', perhaps 'número', then digits.
ASKED_NUMBER = r"(?iU)\b(?:nota(?:\s+fiscal)?|nf)\s+(?:n(?:u\x{301}?|ú)mero\s+)?([0-9]+)"


def answer_number_questions(questions: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """For each question that names an invoice number: its invoices, their total, their items and the mean item value.

    Headers and lines are summed per invoice number, and only for the numbers
    asked for.  A number of over 18 digits is none.
    """
    digits = F.regexp_extract("question", ASKED_NUMBER, 1)
    asked = questions.select("question_id", F.when(F.length(digits).between(1, 18), digits).cast("bigint").alias("asked_number"))
    asked = asked.where(F.col("asked_number").isNotNull()).distinct()
    numbers = asked.select(F.col("asked_number").alias("invoice_number")).distinct()
    heads = earliest_headers(invoices, "access_key", "invoice_number", "invoice_total").join(numbers, "invoice_number", "left_semi")
    heads = heads.groupBy("invoice_number").agg(F.count(F.lit(1)).alias("invoices"), F.sum("invoice_total").cast("decimal(28,2)").alias("total"))
    items = lines.join(numbers, "invoice_number", "left_semi").groupBy("invoice_number", "access_key", "item_number").agg(F.max("item_total").alias("v"))
    items = items.groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("items"), (F.sum("v").cast("double") / F.count("v")).alias("avg_item_total")
    )
    found = asked.withColumnRenamed("asked_number", "invoice_number").join(heads, "invoice_number", "left").join(items, "invoice_number", "left")
    none = F.lit(0).cast("bigint")
    return found.select(
        "question_id", F.col("invoice_number").alias("asked_number"), F.coalesce("invoices", none).alias("invoices"), "total",
        F.coalesce("items", none).alias("items"), "avg_item_total",
    )


def issuer_day_summary(invoices: DataFrame) -> DataFrame:
    """Per issuer and issue day: invoices, exact total and mean of the non-null totals."""
    heads = earliest_headers(invoices, "access_key", "issuer_tax_id", "issued_at", "invoice_total").where(F.col("issued_at").isNotNull())
    agg = heads.groupBy("issuer_tax_id", F.to_date("issued_at").alias("issue_date")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("invoice_total").alias("_sum"),
        F.count("invoice_total").alias("_n"),
    )
    return agg.select(
        "issuer_tax_id",
        "issue_date",
        "invoices",
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(28,2)").alias("total"),
        F.when(F.col("_n") > 0, F.col("_sum").cast("decimal(28,2)").cast("double") / F.col("_n")).alias("avg_total"),
    )


def money_texts(invoices: DataFrame) -> DataFrame:
    """Distinct invoices with their total rendered as Brazilian currency."""
    heads = earliest_headers(invoices, "access_key", "invoice_total")
    return heads.select("access_key", "invoice_total", format_brl("invoice_total").alias("total_text"))


# Keywords that route a question to the header table or to the line table.
HEADER_KEYWORDS = ("valor total", "nota fiscal", "fornecedor", "data", "valor da nota", "total das notas")
ITEM_KEYWORDS = ("produto", "item", "quantidade", "preço unitário", "categoria", "descrição", "itens")


def keyword_score(text: Column, keywords: tuple[str, ...]) -> Column:
    """How many keywords occur in ``text`` (each counted once); null text scores 0."""
    score = F.lit(0)
    for kw in keywords:
        score = score + F.coalesce((F.instr(text, kw) > 0).cast("int"), F.lit(0))
    return score


def route_questions(questions: DataFrame) -> DataFrame:
    """Header and item keyword scores of each distinct question and the chosen table."""
    q = questions.dropDuplicates(["question_id"])
    t = F.lower("question")
    scored = q.withColumn("header_score", keyword_score(t, HEADER_KEYWORDS)).withColumn(
        "item_score", keyword_score(t, ITEM_KEYWORDS)
    )
    return scored.withColumn(
        "route", F.when(F.col("item_score") > F.col("header_score"), F.lit("itens")).otherwise(F.lit("cabecalho"))
    )


def route_summary(routed: DataFrame) -> DataFrame:
    """Per ask day and route: distinct questions, sessions and score ties.

    ``routed`` holds one row per question, so questions and ties are plain
    counts; only sessions need a distinct count.
    """
    return routed.groupBy(F.to_date("asked_at").alias("ask_date"), "route").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("header_score") == F.col("item_score")).alias("ties"),
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Per access key: distinct lines and the exact sum of their totals."""
    per_line = lines.groupBy("access_key", "item_number").agg(F.max("item_total").alias("item_total"))
    return per_line.groupBy("access_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_total").cast("decimal(28,2)").alias("line_total"),
    )


def reconcile(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Each access key in either table: declared total against the sum of its distinct lines.

    Both inputs are reduced per access key first (partial aggregation), so
    the full outer join matches two tables already hash-partitioned on the
    same key and needs no further shuffle.  ``status`` is 'matched',
    'differs', 'no_total' (header without a declared total), 'no_lines'
    or 'no_header'.
    """
    heads = earliest_headers(invoices, "access_key", "received_at", "issuer_tax_id", "issued_at", "invoice_total")
    joined = heads.join(line_totals(lines), "access_key", "full")
    has_header = F.col("received_at").isNotNull()
    has_lines = F.col("lines").isNotNull()
    diff = (F.col("invoice_total") - F.col("line_total")).cast("decimal(28,2)")
    status = (
        F.when(~has_header, F.lit("no_header"))
        .when(~has_lines, F.lit("no_lines"))
        .when(F.col("invoice_total").isNull(), F.lit("no_total"))
        .when(diff == 0, F.lit("matched"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "access_key",
        "issuer_tax_id",
        F.to_date("issued_at").alias("issue_date"),
        F.col("invoice_total").cast("decimal(18,2)").alias("invoice_total"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        "line_total",
        diff.alias("difference"),
        status.alias("status"),
    )


def summarize(
    df: DataFrame,
    by: tuple[str, ...] | list[str],
    sums: tuple[str, ...] = (),
    means: tuple[str, ...] = (),
    where: Column | None = None,
) -> DataFrame:
    """General filter, group and aggregate over either invoice table.

    Rows are filtered by ``where`` (pushed to the scan when it only touches
    stored columns), grouped by ``by`` and reduced to a row count, exact
    sums of ``sums`` and means (exact sum / non-null count) of ``means``.
    """
    rows = df if where is None else df.where(where)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(c).alias(f"sum_{c}") for c in sums]
    aggs += [(F.sum(c).cast("double") / F.count(c)).alias(f"avg_{c}") for c in means]
    return rows.groupBy(*by).agg(*aggs)
