"""Value cases of the column functions, odd inputs included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from beneflux.functions import (
    canonical_id,
    canonical_tax_id,
    clean_money,
    format_brl,
    format_report_date,
    normalize_key,
    normalize_period,
    repair_date,
    repair_scale,
    state_code_from_name,
    state_tokens,
    uf_state_name,
)


def one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalize_key(spark):
    vals = [" São   Paulo ", "Paraná", "sind. serv.\t", None, " Goiás ", "ÁGUA", "straße", "x\ny"]
    got = [r[0] for r in one_column(spark, vals).select(normalize_key("s")).collect()]
    assert got == ["SAO PAULO", "PARANA", "SIND. SERV.", "", "GOIAS", "AGUA", "STRASSE", "X Y"]


def test_normalize_key_is_idempotent(spark):
    vals = [" São   Paulo ", "Paraná", "ÇÃÕ  é", "\tx "]
    df = one_column(spark, vals).select(normalize_key("s").alias("k"))
    once = [r[0] for r in df.collect()]
    twice = [r[0] for r in df.select(normalize_key("k")).collect()]
    assert once == twice


def test_canonical_id(spark):
    vals = ["123", "123.0", " 123 ", "\t123.0 ", "", "   ", None, ".0", "12.0.0", "0"]
    got = [r[0] for r in one_column(spark, vals).select(canonical_id("s")).collect()]
    assert got == ["123", "123", "123", "123", None, None, None, None, "12.0", "0"]


def test_canonical_tax_id(spark):
    vals = ["20.000.025/0001-01", " 20000025000101 ", "200000250001-01", "123", None]
    got = [r[0] for r in one_column(spark, vals).select(canonical_tax_id("s")).collect()]
    assert got == ["20000025000101", "20000025000101", "20000025000101", "00000000000123", None]


def test_state_tokens(spark):
    vals = ["SEÇÃO PAÍS SP - RJ", "SIND DO RIO", "SINDSP", "sind trab go e df", None, "sp_rj sp", "AM/PA"]
    got = [r[0] for r in one_column(spark, vals).select(state_tokens("s")).collect()]
    assert got == [["SP", "RJ"], [], [], ["GO", "DF"], [], ["SP"], ["AM", "PA"]]


def test_state_lookups(spark):
    df = spark.createDataFrame([(" sp ", "São Paulo"), ("XX", "sao paulo"), (None, None), ("df", "Distrito  Federal")], "uf string, state string")
    got = df.select(uf_state_name("uf"), state_code_from_name("state")).collect()
    assert [tuple(r) for r in got] == [("SAO PAULO", "SP"), (None, "SP"), (None, None), ("DISTRITO FEDERAL", "DF")]


@pytest.mark.parametrize(
    "text,amount,rate",
    [
        ("R$ 36,00", "36", "36"),
        ("1.234,56", "1234.56", "12.3456"),
        ("2.750", "2750", "27.5"),
        ("-28,00", "-28", "-28"),
        ("a combinar", "0", "0"),
        (None, "0", "0"),
        ("330", "330", "33"),
        ("150,00", "150", "15"),
        ("100", "100", "100"),
        ("5", "5", "5"),
        ("3,15", "3.15", "3.15"),
        ("R$ 33,00", "33", "33"),
        ("-", "0", "0"),
        ("1-2", "0", "0"),
        ("7.5", "75", "75"),
    ],
)
def test_clean_money_and_scale(spark, text, amount, rate):
    row = one_column(spark, [text]).select(clean_money("s").alias("a")).select("a", repair_scale("a").alias("r")).first()
    assert row.a == Decimal(amount)
    assert row.r == Decimal(rate)


def test_repair_dates(spark):
    vals = ["2025-05-01", "01/05/2025", "1/5/2025", "45778", "31/02/2025", "sem data", "2025-13-01",
            "00/00/0000", "-", "", None, "2025-05-20 00:00:00", " 2025-05-02 ", "2025-5-1", "1234567"]
    got = [r[0] for r in one_column(spark, vals).select(repair_date("s")).collect()]
    d = dt.date
    assert got == [d(2025, 5, 1), d(2025, 5, 1), d(2025, 5, 1), d(2025, 5, 1), None, None, None, None, None,
                   None, None, d(2025, 5, 20), d(2025, 5, 2), None, None]


def test_format_report_date(spark):
    vals = ["2025-04-07", "7/4/2025", "45754", "x", None]
    got = [r[0] for r in one_column(spark, vals).select(format_report_date(repair_date("s"))).collect()]
    assert got == ["07/04/2025", "07/04/2025", "07/04/2025", "", ""]


def test_normalize_period(spark):
    vals = ["05/2025", "2025-05", "2025/05", "05-2025", "05.2025", "2025-05-20", "20/5/2025", " 5/2025 ",
            "13/2025", "maio/2025", "", None, "2025-02-30", "0/2025"]
    got = [r[0] for r in one_column(spark, vals).select(normalize_period("s", "01/1999")).collect()]
    assert got == ["05/2025"] * 8 + ["01/1999"] * 6


def test_format_brl(spark):
    df = spark.createDataFrame([(Decimal(x) if x is not None else None,) for x in
                                ["1234.5", "0.7", "1234567.891", "-1234.5", None, "0", "0.005", "-0.004"]], "x decimal(18,3)")
    got = [r[0] for r in df.select(format_brl("x")).collect()]
    assert got == ["R$ 1.234,50", "R$ 0,70", "R$ 1.234.567,89", "R$ -1.234,50", None, "R$ 0,00", "R$ 0,01", "R$ 0,00"]
