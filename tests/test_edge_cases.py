"""Cases at the edges: time zones, repeated headers, unusual characters, long rate sheets, other cost shares."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from beneflux.functions.text import normalize_key
from beneflux.operators.benefits import split_cost
from beneflux.operators.invoices import search_rows
from beneflux.operators.rates import price_places, with_prices
from beneflux.operators.roster import conform_days_sheet, conform_rate_sheet
from beneflux.sources.tables import schema_of


def test_search_by_day_ignores_the_session_time_zone(spark, data_dir):
    invoices = spark.read.schema(schema_of("invoices")).parquet(os.path.join(data_dir, "sf0.001", "invoices.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        days = {r.issued_at.date() for r in search_rows(invoices, day=dt.date(2024, 1, 15)).select("issued_at").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == {dt.date(2024, 1, 15)}


def test_repeated_headers_are_told_apart_by_place(spark):
    days = spark.createDataFrame([("A", "B", 1, 2, 2)], "a string, b string, c int, d int, e int")
    out = conform_days_sheet(days.toDF("SINDICATO", "SINDICATO", "DIAS UTEIS", "DIAS UTEIS", "src_row")).first()
    assert (out.union_name, out.base_days) == ("B", 2)
    rates = spark.createDataFrame([("A", "B", "1", "2", 2)], "a string, b string, c string, d string, e int")
    out = conform_rate_sheet(rates.toDF("SINDICATO", "SINDICATO", "VALOR", "VALOR", "src_row")).first()
    assert (out.rate_key, out.rate_text) == ("A", "1")


@pytest.mark.parametrize(
    "text,key",
    [("…", "..."), ("½", "1\u20442"), ("™", "TM"), ("Ⅳ", "IV"), ("№ 5", "No 5"), ("Sind. nº 5", "SIND. No 5"), ("ção", "CAO"), ("ﬁm", "FIM"), ("⑩", "10"), ("㎡", "m2"), ("㈱", "(株)"), ("⒈", "1."), (None, "")],
)
def test_keys_decompose_characters_fully(spark, text, key):
    assert spark.createDataFrame([(text,)], "t string").select(normalize_key("t")).first()[0] == key


def test_a_rate_sheet_may_have_many_keys(spark):
    sheet = spark.range(100_000).select(
        F.format_string("SIND UNIDADE %05d", "id").alias("rate_key"), F.format_string("R$ %d,00", F.col("id") % 80 + 12).alias("rate_text"),
        (F.col("id") + 2).alias("src_row"),
    )
    staff = spark.createDataFrame(
        [("O SIND UNIDADE 00042 DO SUL", None, None), ("outro", None, None), ("sind unidade 04999", None, None)] * 2, "union_name string, state string, uf string"
    )
    priced = with_prices(staff, price_places(staff, sheet), "resolved").orderBy("union_name")
    hits = [(int(r.resolved.rate), r.resolved.reason.split(":")[0]) for r in priced.collect()]
    assert hits == [(54, "match_substring_norm")] * 2 + [(0, "no_match")] * 2 + [(51, "match_exact_sindicato")] * 2
    plan = priced._jdf.queryExecution().executedPlan().toString()
    assert "UNIDADE 0" not in plan


def test_any_share_adds_up_to_the_total(spark):
    rows = [(Decimal(n) / 100, Decimal(n) / 100) for n in range(200)]
    out = split_cost(spark.createDataFrame(rows, "daily_rate decimal(18,6), total decimal(18,6)"), Decimal("0.75"))
    assert all(r.employer_cost + r.employee_deduction == r.total for r in out.collect())
