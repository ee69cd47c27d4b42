"""Hand-derived monthly report for a small made-up company, including policy switches."""

from __future__ import annotations

from decimal import Decimal

import pytest

from beneflux.operators.benefits import BenefitPolicy
from beneflux.plans.benefit import BenefitInputs, BenefitJob
from beneflux.sources.tables import schema_of

# Made-up HR extracts and lookup sheets for the test.
ACTIVE = [
    ("1", "ANALISTA", "Trabalhando", "SIND TEC SP"),
    ("2", "ANALISTA", "Trabalhando", "SIND TEC RS"),
    ("3", "ANALISTA", "Trabalhando", "SIND TEC SP"),
    ("4", "ANALISTA", "Trabalhando", "SIND TEC SP"),
    ("5", "ANALISTA", "Trabalhando", "SIND TEC RS"),
    ("6", "ANALISTA", "Trabalhando", "SIND DO RIO DE JANEIRO"),
    ("7", "ANALISTA", "Trabalhando", "Paraná"),
    ("8", "ANALISTA", "Trabalhando", "SIND LIVRE"),
    ("9", "ANALISTA", "Trabalhando", "SIND EMPRESAS"),
    ("11", "ANALISTA", "Trabalhando", "Paraná"),
    ("12", "DIRETOR", "Trabalhando", "SIND TEC SP"),
    ("13", "ANALISTA", "Licença Maternidade", "SIND TEC SP"),
    ("14", "ANALISTA DE COMERCIO EXTERIOR", "Trabalhando", "SIND TEC SP"),
]
VACATIONS = [("2", "Férias", 10), ("11", "Férias", 30)]
TERMINATIONS = [("3", "2025-05-15", "OK"), ("4", "2025-05-16", "OK"), ("5", "2025-05-20", None)]
HIRES = [("7", "2025-04-07", "ANALISTA"), ("10", "14/04/2025", "ASSISTENTE")]
LEAVE = [("6",)]
DAYS = [("SIND TEC SP", 22), ("SIND TEC RS", 21), ("SIND DO RIO DE JANEIRO", 21), ("Paraná", 22), ("SIND LIVRE", 20),
        ("SIND EMPRESAS", 20)]
RATES = [("Paraná", "R$ 35,00"), ("Rio de Janeiro", "R$ 36,00"), ("Rio Grande do Sul", "340"), ("São Paulo", "R$ 37,50")]

D = Decimal
N2, N3, N4 = "Sem dias úteis no período", "Valor unitário do sindicato/estado não encontrado", "Valor diário obtido por fallback (UF/Estado)"
N5, N6 = "Valor diário obtido por fallback (substring)", "Valor diário obtido por fallback"
N7, N8 = "Desligamento comunicado até dia 15", "Desligamento após dia 15 (proporcional)"

# employee -> (hire_date, union, days, daily_rate, total, employer, employee, notes)
EXPECTED = {
    "1": ("", "SIND TEC SP", 22, D("37.50"), D("825.00"), D("660.00"), D("165.00"), ""),
    "2": ("", "SIND TEC RS", 11, D("34.00"), D("374.00"), D("299.20"), D("74.80"), ""),
    "3": ("", "SIND TEC SP", 0, D("37.50"), D("0.00"), D("0.00"), D("0.00"), f"{N2} | {N4} | {N7}"),
    "4": ("", "SIND TEC SP", 5, D("37.50"), D("187.50"), D("150.00"), D("37.50"), N8),
    "5": ("", "SIND TEC RS", 10, D("34.00"), D("340.00"), D("272.00"), D("68.00"), ""),
    "6": ("", "SIND DO RIO DE JANEIRO", 0, D("36.00"), D("0.00"), D("0.00"), D("0.00"), f"{N2} | {N5}"),
    "7": ("07/04/2025", "Paraná", 22, D("35.00"), D("770.00"), D("616.00"), D("154.00"), ""),
    "8": ("", "SIND LIVRE", 20, D("0.00"), D("0.00"), D("0.00"), D("0.00"), ""),
    "9": ("", "SIND EMPRESAS", 20, D("35.00"), D("700.00"), D("560.00"), D("140.00"), ""),
    "10": ("14/04/2025", "NÃO INFORMADO", 0, D("0.00"), D("0.00"), D("0.00"), D("0.00"), f"{N2} | {N3}"),
    "11": ("", "Paraná", 0, D("35.00"), D("0.00"), D("0.00"), D("0.00"), f"{N2} | {N6}"),
}
PRICING_REASONS = {
    "1": "match_uf_in_sindicato:SP", "2": "match_uf_in_sindicato:RS", "3": "match_uf_in_sindicato:SP",
    "4": "match_uf_in_sindicato:SP", "5": "match_uf_in_sindicato:RS", "6": "match_substring_norm:RIO DE JANEIRO",
    "7": "match_exact_sindicato", "8": "no_match", "9": "match_substring_norm:PR", "10": "no_match",
    "11": "match_exact_sindicato",
}


def _frame(spark, name, rows, make):
    return spark.createDataFrame([make(i, r) for i, r in enumerate(rows, start=2)], schema_of(name))


@pytest.fixture(scope="module")
def inputs(spark):
    f = "rh/{}.xlsx"
    return BenefitInputs(
        active=_frame(spark, "staff_active", ACTIVE, lambda i, r: (*r, None, None, None, f.format("ativos"), i)),
        vacations=_frame(spark, "staff_vacations", VACATIONS, lambda i, r: (*r, f.format("ferias"), i)),
        terminations=_frame(spark, "staff_terminations", TERMINATIONS, lambda i, r: (*r, f.format("desligados"), i)),
        hires=_frame(spark, "staff_hires", HIRES, lambda i, r: (*r, f.format("admissao"), i)),
        leave=_frame(spark, "staff_leave", LEAVE, lambda i, r: (*r, f.format("afastamentos"), i)),
        working_days=_frame(spark, "union_days", DAYS, lambda i, r: (*r, i + 1)),
        scope=spark.createDataFrame([], schema_of("rule_scope")),
        rates=_frame(spark, "union_rates", RATES, lambda i, r: (*r, i)),
    )


def by_employee(df):
    return {r.employee_id: r for r in df.collect()}


def test_golden_report(inputs):
    job = BenefitJob(inputs)
    got = by_employee(job.report())
    assert set(got) == set(EXPECTED)
    for emp, want in EXPECTED.items():
        r = got[emp]
        assert (r.hire_date, r.union_name, r.days, r.daily_rate, r.total, r.employer_cost, r.employee_deduction,
                r.notes) == want, emp
        assert r.period == "05/2025"
    reasons = {r.employee_id: r.reason for r in job.pricing_table().collect()}
    assert reasons == PRICING_REASONS


def test_without_vacation_deduction(inputs):
    got = by_employee(BenefitJob(inputs, policy=BenefitPolicy(deduct_vacation=False)).report())
    assert (got["2"].days, got["2"].total) == (21, D("714.00"))
    assert (got["11"].days, got["11"].total, got["11"].notes) == (22, D("770.00"), "")


def test_halving_once(inputs):
    got = by_employee(BenefitJob(inputs, policy=BenefitPolicy(halve_once=True)).report())
    assert (got["4"].days, got["4"].total) == (11, D("412.50"))


def test_excluded_staff_are_counted(inputs):
    summary = BenefitJob(inputs).exclusion_summary().first()
    assert (summary.input_rows, summary.by_role, summary.by_status, summary.by_abroad, summary.removed, summary.kept) == (
        14, 1, 1, 1, 3, 11)


def test_whole_word_rates(inputs):
    job = BenefitJob(inputs, policy=BenefitPolicy(whole_word_rates=True))
    reasons = {r.employee_id: r.reason for r in job.pricing_table().collect()}
    assert reasons["9"] == "no_match"
    assert reasons["6"] == "match_substring_norm:RIO DE JANEIRO"
