"""Per-operator HR queries against DuckDB statements of the same rules."""

from __future__ import annotations

import os

import pytest

from beneflux.plans import hr as Q
from tests.oracle import compare

PAIRS = {
    "excluded_role": (Q.excluded_roles, Q.FLAG_EXCLUDED_ROLE_SQL),
    "leave_status": (Q.leave_statuses, Q.FLAG_LEAVE_STATUS_SQL),
    "abroad": (Q.abroad_staff, Q.FLAG_ABROAD_SQL),
    "fill_missing": (Q.filled_vacations, Q.FILL_MISSING_SQL),
    "reset": (Q.reset_vacations, Q.RESET_OUT_OF_RANGE_SQL),
    "vacation_totals": (Q.vacation_totals, Q.SUM_VACATION_DAYS_SQL),
    "on_leave": (Q.staff_on_leave, Q.FLAG_ON_LEAVE_SQL),
    "rule_scope": (Q.staff_rule_scope, Q.FLAG_RULE_SCOPE_SQL),
    "unmatched": (Q.unmatched_employees, Q.UNMATCHED_EMPLOYEE_AUDIT_SQL),
    "duplicates": (Q.duplicate_employees, Q.DUPLICATE_EMPLOYEE_AUDIT_SQL),
    "first_present": (Q.staff_place, Q.FIRST_PRESENT_SQL),
    "clean_money": (Q.rate_amounts, Q.CLEAN_MONEY_SQL),
    "repair_scale": (Q.rescaled_rates, Q.REPAIR_SCALE_SQL),
    "state_tokens": (Q.union_state_tokens, Q.EXTRACT_STATE_TOKENS_SQL),
    "union_keys": (Q.union_keys, Q.NORMALIZE_KEYS_SQL),
    "keep_last": (Q.working_days_lookup, Q.KEEP_LAST_PER_KEY_SQL),
    "base_days": (Q.union_base_days, Q.LOOKUP_BASE_DAYS_SQL),
    "repair_dates": (Q.termination_dates, Q.REPAIR_DATES_SQL),
    "report_dates": (Q.hire_date_texts, Q.FORMAT_REPORT_DATES_SQL),
    "first_termination": (Q.first_termination, Q.LOOKUP_FIRST_TERMINATION_SQL),
    "merge": (Q.merged_lineage, Q.MERGE_EXTRACTS_SQL),
    "priority": (Q.priority_fields, Q.COALESCE_BY_PRIORITY_SQL),
    "roster": (Q.roster, Q.ROSTER_BUILD_SQL),
    "project_roster": (Q.roster_columns, Q.PROJECT_ROSTER_SQL),
    "filter_eligible": (Q.eligibility_flags, Q.FILTER_ELIGIBLE_SQL),
    "exclusion_summary": (Q.exclusion_counts, Q.EXCLUSION_SUMMARY_SQL),
    "validated": (Q.validated_roster, Q.ROSTER_VALIDATION_SQL),
    "payable_days": (Q.payable_days_stage, Q.PAYABLE_DAYS_STAGE_SQL),
    "termination_rule": (Q.termination_rule_stage, Q.TERMINATION_RULE_STAGE_SQL),
    "rate_dimension": (Q.rate_dimension, Q.BUILD_RATE_DIMENSION_SQL),
    "match_exact": (Q.exact_union_rates, Q.MATCH_RATE_EXACT_SQL),
    "match_state": (Q.state_column_rates, Q.MATCH_RATE_BY_STATE_SQL),
    "match_token": (Q.token_rates, Q.MATCH_RATE_BY_TOKEN_SQL),
    "match_substring": (Q.substring_rates, Q.MATCH_RATE_BY_SUBSTRING_SQL),
    "resolve_rate": (Q.resolved_rates, Q.RESOLVE_RATE_SQL),
    "resolve_display": (Q.display_rates, Q.RESOLVE_DISPLAY_RATE_SQL),
    "pricing_stage": (Q.benefit_pricing_stage, Q.BENEFIT_PRICING_STAGE_SQL),
    "daily_rate": (Q.report_daily_rates, Q.DAILY_RATE_SQL),
    "split_cost": (Q.cost_split, Q.SPLIT_COST_SQL),
    "notes": (Q.report_notes, Q.ANNOTATE_NOTES_SQL),
    "report": (Q.monthly_report, Q.MONTHLY_BENEFIT_REPORT_SQL),
    "cost_summary": (Q.cost_summary, Q.BENEFIT_COST_SUMMARY_SQL),
    "rate_audit": (Q.rate_audit, Q.RATE_RESOLUTION_AUDIT_SQL),
    "rate_gaps": (Q.rate_gaps, Q.RATE_SHEET_GAPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, data_dir, folder, name):
    fn, sql = PAIRS[name]
    path = os.path.join(data_dir, folder)
    got, want = compare(fn(spark, path), path, sql)
    assert got == want, {"only_spark": list((got - want).items())[:5], "only_sql": list((want - got).items())[:5]}
