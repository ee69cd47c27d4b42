"""Rate cascades, extract merge and summaries against the brute-force model."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from beneflux.plans import hr
from beneflux.plans.benefit import BenefitJob


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _by_row(df, *cols):
    return {(r.src_file, r.src_row): tuple(r[c] for c in cols) for r in df.collect()}


def test_cascade_tiers_agree_with_the_cascade(spark, folder):
    exact = _by_row(hr.exact_union_rates(spark, folder), "raw_rate", "norm_rate")
    state = _by_row(hr.state_column_rates(spark, folder), "rate", "reason")
    token = _by_row(hr.token_rates(spark, folder), "token", "rate", "reason")
    sub = _by_row(hr.substring_rates(spark, folder), "matched_key", "rate", "reason")
    resolved = _by_row(hr.resolved_rates(spark, folder), "rate", "reason")
    for key, (rate, reason) in resolved.items():
        tiers = [
            (exact[key][0], "match_exact_sindicato") if exact[key][0] is not None else None,
            state[key] if state[key][1] is not None else None,
            token[key][1:] if token[key][2] is not None else None,
            sub[key][1:] if sub[key][2] is not None else None,
        ]
        first = next((t for t in tiers if t is not None), (Decimal(0), "no_match"))
        assert (rate, reason) == first, key
        if token[key][2] is not None:
            assert token[key][2].endswith(":" + token[key][0])
        if sub[key][2] is not None:
            assert sub[key][2] == "match_substring_norm:" + sub[key][0]


def test_audit_trail_structure(spark, folder):
    job = BenefitJob.from_folder(spark, folder)
    audit = job.audit().collect()
    rows = job.report().count()
    stages = Counter(r.stage for r in audit)
    assert stages["days"] == stages["pricing"] == stages["report"] == rows
    assert stages["termination"] <= rows
    assert all("\n" not in r.message and "\r" not in r.message for r in audit)
    reasons = Counter(r.reason for r in audit if r.stage == "termination")
    assert set(reasons) <= {"out_of_scope", "cutoff_zero", "cutoff_half", "unchanged"}
    priced = Counter(r.reason for r in job.pricing_table().collect())
    assert Counter(r.reason for r in audit if r.stage == "pricing") == priced
