"""Properties: key normalization laws on generated text; results independent of partitioning."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from beneflux.functions.text import canonical_id, normalize_key
from beneflux.plans import hr
from beneflux.plans.benefit import BenefitInputs, BenefitJob
from beneflux.sources.tables import Tables

TEXT = st.text(
    alphabet=st.characters(codec="utf-8", categories=("L", "M", "N", "P", "Zs", "Cc")), max_size=30
)


@settings(max_examples=3, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=80))
def test_normalize_key_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s",
        normalize_key("s").alias("k"),
        normalize_key(normalize_key("s")).alias("kk"),
        normalize_key(F_lower("s")).alias("k_lower"),
        normalize_key(F_pad("s")).alias("k_pad"),
    ).collect()
    for r in rows:
        if r.k == r.k.upper().strip():  # a few characters fold to small letters or spaces
            assert r.k == r.kk
        assert r.k == r.k_pad
        if r.s == unicodedata.normalize("NFC", r.s) and r.s.lower().upper() == r.s.upper():
            assert r.k == r.k_lower


def F_lower(c):
    from pyspark.sql import functions as F

    return F.lower(c)


def F_pad(c):
    from pyspark.sql import functions as F

    return F.concat(F.lit(" \t "), F.col(c), F.lit("　 "))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\s{0,2}[0-9]{1,6}(\.0)?\s{0,2}", fullmatch=True)), min_size=20, max_size=40))
def test_canonical_id_variants_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", canonical_id("s").alias("c")).collect():
        if r.s is None or r.s.strip() in ("", ".0"):
            assert r.c is None
        else:
            t = r.s.strip()
            assert r.c == (t[:-2] if t.endswith(".0") else t)


def test_lookups_preserve_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    n = Tables(spark, folder).staff_active.count()
    for fn in (hr.union_base_days, hr.staff_on_leave, hr.staff_rule_scope, hr.resolved_rates, hr.display_rates,
               hr.exact_union_rates):
        assert fn(spark, folder).count() == n, fn.__name__


def test_repartitioning_does_not_change_the_report(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    base = BenefitJob.from_folder(spark, folder)
    i = base.inputs
    shuffled = BenefitInputs(*(df.repartition(5) for df in (
        i.active, i.vacations, i.terminations, i.hires, i.leave, i.working_days, i.scope, i.rates)))
    a = Counter(tuple(r) for r in base.report().collect())
    b = Counter(tuple(r) for r in BenefitJob(shuffled).report().collect())
    assert a == b
