"""Invoice, question and result-file queries against DuckDB statements of the same rules."""

from __future__ import annotations

import os
import re

import pytest

from beneflux.plans import invoices as Q
from tests.oracle import compare

PAIRS = {
    "preview": (Q.preview, Q.INVOICE_PREVIEW_SQL),
    "total_by_day": (Q.daily_totals, Q.INVOICE_TOTAL_BY_DAY_SQL),
    "item_count": (Q.item_counts, Q.INVOICE_ITEM_COUNT_SQL),
    "avg_item_value": (Q.item_averages, Q.INVOICE_AVG_ITEM_VALUE_SQL),
    "product_summary": (Q.products, Q.INVOICE_SUMMARY_SQL),
    "issuer_days": (Q.issuer_days, Q.ISSUER_INVOICE_SUMMARY_SQL),
    "format_money": (Q.money_texts, Q.FORMAT_MONEY_SQL),
    "by_issuer": (Q.issuer_invoices, Q.INVOICES_BY_ISSUER_SQL),
    "by_recipient": (Q.recipient_invoices, Q.INVOICES_BY_RECIPIENT_SQL),
    "search": (Q.searched_invoices, Q.SEARCH_INVOICE_ROWS_SQL),
    "classify": (Q.question_routes, Q.CLASSIFY_BY_KEYWORDS_SQL),
    "route_summary": (Q.route_load, Q.QUESTION_ROUTE_SUMMARY_SQL),
    "tag_period": (Q.run_periods, Q.TAG_PERIOD_FROM_PATH_SQL),
    "latest_result": (Q.latest_runs, Q.LATEST_RESULT_SQL),
    "normalize_periods": (Q.typed_periods, Q.NORMALIZE_PERIODS_SQL),
    "issuer_prices": (Q.issuer_prices, Q.ISSUER_PRICES_SQL),
    "number_answers": (Q.number_answers, Q.NUMBER_ANSWERS_SQL),
    "reconciliation": (Q.reconciliation, Q.INVOICE_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, data_dir, folder, name):
    fn, sql = PAIRS[name]
    path = os.path.join(data_dir, folder)
    got, want = compare(fn(spark, path), path, sql)
    assert got == want, {"only_spark": list((got - want).items())[:5], "only_sql": list((want - got).items())[:5]}


def test_search_by_text_and_number(spark, data_dir):
    from beneflux.operators.invoices import search_rows
    from beneflux.sources.tables import Tables
    import datetime as dt

    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    heads = t.invoices
    any_row = heads.where("issuer_name IS NOT NULL AND issued_at IS NOT NULL").orderBy("access_key").first()
    word = any_row.issuer_name.split()[0].upper()
    got = search_rows(heads, day=any_row.issued_at.date(), number=any_row.invoice_number, text=f"  {word} ")
    assert any_row.access_key in {r.access_key for r in got.collect()}
    assert search_rows(heads, day=dt.date(1990, 1, 1)).count() == 0
    lines = search_rows(t.invoice_lines, text="xyz-no-such-product", text_columns=("description",))
    assert lines.count() == 0


def test_summarize_matches_item_totals(spark, data_dir):
    from pyspark.sql import functions as F

    from beneflux.operators.invoices import summarize
    from beneflux.sources.tables import Tables

    lines = Tables(spark, os.path.join(data_dir, "odd")).invoice_lines
    got = summarize(lines, ["category"], sums=("item_total",), means=("quantity",), where=F.col("item_total") > 0)
    total = sum(r.sum_item_total for r in got.collect())
    assert total == lines.where("item_total > 0").agg(F.sum("item_total")).first()[0]
    assert sum(r.rows for r in got.collect()) == lines.where("item_total > 0").count()


def test_whole_word_substring_matching(spark):
    from beneflux.operators.rates import price_places, with_prices

    # made-up rate sheet and union names for the test
    rates = spark.createDataFrame([("Paraná", "35", 1)], "rate_key string, rate_text string, src_row bigint")
    staff = spark.createDataFrame([("SIND EMPRESAS", None, None), ("SIND PR LESTE", None, None)], "union_name string, state string, uf string")
    for whole, want in ((False, ["match_substring_norm:PR", "match_uf_in_sindicato:PR"]),
                        (True, ["no_match", "match_uf_in_sindicato:PR"])):
        priced = with_prices(staff, price_places(staff, rates, whole_word=whole), "resolved")
        assert [r.resolved.reason for r in priced.orderBy("union_name").collect()] == want


def test_recipients_are_found_however_their_number_is_written(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    heads = spark.read.parquet(f"{folder}/invoices.parquet").where("recipient_tax_id IS NOT NULL").select("access_key", "recipient_tax_id").collect()
    number = lambda text: re.sub("[^0-9]", "", text).zfill(14)
    wanted = number(heads[0].recipient_tax_id)
    typed = f" {wanted[:2]}.{wanted[2:5]}.{wanted[5:8]}/{wanted[8:12]}-{wanted[12:]} "
    found = Q.recipient_invoices(spark, folder, typed).collect()
    assert {r.access_key for r in found} == {r.access_key for r in heads if number(r.recipient_tax_id) == wanted}
