"""Per-operator HR queries over one folder of input tables.

Each function takes ``(spark, root)`` and returns a lazy DataFrame over the
whole of its input tables; they are the building blocks of the benefit job
exposed one at a time, so each rule can be inspected and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.functions.dates import format_report_date, repair_date
from beneflux.functions.money import clean_money, repair_scale
from beneflux.functions.states import state_code_from_name, state_tokens, uf_state_name
from beneflux.functions.text import canonical_id, normalize_key, ustrip
from beneflux.operators import benefits as B
from beneflux.operators.eligibility import (
    TEXT_COLUMNS,
    abroad,
    excluded_role,
    fill_missing,
    in_range_or_zero,
    leave_status,
)
from beneflux.operators.rates import build_rate_dimension, price_places, tier_hit, with_prices
from beneflux.operators.roster import (
    EMP_KEY,
    ROSTER_COLUMNS,
    coalesce_by_priority,
    id_of_key,
    keyed,
    merge_lineage,
    merged_extracts,
    project_roster,
)
from beneflux.plans.benefit import BenefitJob
from beneflux.plans.sqltext import canon_id, norm_key, trim_ws
from beneflux.sources.tables import Tables

ROW_ID = ("src_file", "src_row")


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# -- text, states, money, dates ----------------------------------------------


def union_keys(spark: SparkSession, root: str) -> DataFrame:
    """Accent-, case- and spacing-insensitive key of every staff union name."""
    a = _t(spark, root).staff_active
    return a.select(*ROW_ID, "union_name", normalize_key("union_name").alias("union_key"))


def state_names_and_codes(spark: SparkSession, root: str) -> DataFrame:
    """State name for each staff uf code and state code for each state name."""
    a = _t(spark, root).staff_active
    return a.select(
        *ROW_ID,
        "uf",
        "state",
        uf_state_name("uf").alias("uf_state_name"),
        state_code_from_name("state").alias("state_code"),
    )


def union_state_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Standalone state codes written inside each union name, in order."""
    a = _t(spark, root).staff_active
    return a.select(*ROW_ID, "union_name", state_tokens("union_name").alias("tokens"))


def rate_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Typed money text of the rate sheet parsed to a number (0 when unreadable)."""
    r = _t(spark, root).union_rates
    return r.select("src_row", "rate_text", clean_money("rate_text").alias("amount"))


def rescaled_rates(spark: SparkSession, root: str, lo: int = 10, hi: int = 100) -> DataFrame:
    """Parsed rate amounts divided into the plausible daily range."""
    r = _t(spark, root).union_rates.select("src_row", clean_money("rate_text").alias("amount"))
    return r.select("src_row", "amount", repair_scale("amount", lo, hi).alias("rate"))


def termination_dates(spark: SparkSession, root: str) -> DataFrame:
    """Hand-typed termination dates parsed (ISO, day-first or serial; else null)."""
    t = _t(spark, root).staff_terminations
    return t.select(*ROW_ID, "termination_date", repair_date("termination_date").alias("parsed_date"))


def hire_date_texts(spark: SparkSession, root: str) -> DataFrame:
    """Hire dates rendered dd/MM/yyyy for the report ('' when unknown)."""
    h = _t(spark, root).staff_hires
    return h.select(*ROW_ID, "hire_date", format_report_date(repair_date("hire_date")).alias("hire_text"))


def staff_place(spark: SparkSession, root: str) -> DataFrame:
    """First present of city, state, uf (blank counts as missing) and which one."""
    a = _t(spark, root).staff_active
    cols = ("city", "state", "uf")
    trimmed = {c: ustrip(c) for c in cols}
    present = {c: F.coalesce(trimmed[c] != "", F.lit(False)) for c in cols}
    place = F.coalesce(*[F.when(present[c], trimmed[c]) for c in cols])
    source = F.coalesce(*[F.when(present[c], F.lit(c)) for c in cols])
    return a.select(*ROW_ID, place.alias("place"), source.alias("place_from"))


# -- lookups -------------------------------------------------------------------


def union_base_days(spark: SparkSession, root: str) -> DataFrame:
    """Union working days attached to each staff row (0 on a miss)."""
    t = _t(spark, root)
    df = B.with_base_days(t.staff_active, t.union_days)
    return df.select(*ROW_ID, "union_name", "base_days", F.col("base_matched").alias("matched"))


def working_days_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The working-days sheet deduplicated by key: last value, first position."""
    d = B.working_days_dimension(_t(spark, root).union_days)
    return d.select("union_key", F.col("base_days").cast("int"), "position", "row_count")


def staff_on_leave(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows flagged when their employee is in the leave list."""
    t = _t(spark, root)
    df = B.flag_in(keyed(t.staff_active, "active"), B.key_set(t.staff_leave, "leave", "on_leave"), "on_leave")
    return df.select(*ROW_ID, canonical_id("employee_id").alias("employee_id"), "on_leave")


def staff_rule_scope(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows the termination rule applies to (everyone when the list is empty)."""
    t = _t(spark, root)
    scope = t.rule_scope
    df = B.flag_in(keyed(t.staff_active, "active"), B.key_set(scope, "scope", "in_list"), "in_list")
    return df.select(
        *ROW_ID,
        canonical_id("employee_id").alias("employee_id"),
        (F.col("in_list") | ~scope.exists()).alias("in_scope"),
    )


def first_termination(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's first row of the raw termination sheet."""
    f = B.first_terminations(_t(spark, root).staff_terminations)
    return f.select(
        id_of_key().alias("employee_id"),
        F.col("term_file").alias("src_file"),
        F.col("term_row").alias("src_row"),
        F.col("term_date_text").alias("termination_date"),
        F.col("term_notice").alias("termination_notice"),
        F.col("term_date").alias("parsed_date"),
        F.col("term_notice_ok").alias("notice_ok"),
    )


def vacation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Raw vacation days summed per employee."""
    v = B.vacation_sums(_t(spark, root).staff_vacations)
    return v.select(
        id_of_key().alias("employee_id"),
        F.col("vacation_sum").alias("vacation_days"),
        F.col("vacation_rows").alias("row_count"),
    )


# -- rates -----------------------------------------------------------------------


def rate_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Daily-rate lookup under raw and normalized keys with state-code aliases."""
    return build_rate_dimension(_t(spark, root).union_rates)


def _staff_prices(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """All active staff with what the named columns of the priced places hold for them."""
    t = _t(spark, root)
    return with_prices(t.staff_active, price_places(t.staff_active, t.union_rates), *columns)


def exact_union_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate of each staff row by exact union name, raw and normalized."""
    a = _staff_prices(spark, root, "union_raw", "union_norm")
    return a.select(*ROW_ID, "union_name", F.col("union_raw.rate").alias("raw_rate"), F.col("union_norm.rate").alias("norm_rate"))


def state_column_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate of each staff row from its state name or code columns."""
    hit = tier_hit("by_state")
    return _staff_prices(spark, root, "by_state").select(*ROW_ID, "state", "uf", hit.rate.alias("rate"), hit.reason.alias("reason"))


def token_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate from the leftmost state code in the union name that has a rate."""
    hit = tier_hit("by_token")
    return _staff_prices(spark, root, "by_token").select(
        *ROW_ID, "union_name", F.col("by_token.label").alias("token"), hit.rate.alias("rate"), hit.reason.alias("reason")
    )


def substring_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate from the first normalized rate key contained in the normalized union name."""
    hit = tier_hit("by_substring")
    return _staff_prices(spark, root, "by_substring").select(
        *ROW_ID, "union_name", F.col("by_substring.key").alias("matched_key"), hit.rate.alias("rate"), hit.reason.alias("reason")
    )


def resolved_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pricing cascade over every staff row: one rate and its reason."""
    return _staff_prices(spark, root, "resolved").select(*ROW_ID, "union_name", "resolved.*")


def display_rates(spark: SparkSession, root: str) -> DataFrame:
    """Report-stage cascade over every staff row (extra normalized exact tier)."""
    return _staff_prices(spark, root, "displayed").select(*ROW_ID, ustrip("union_name").alias("union_name"), "displayed.*")


# -- roster --------------------------------------------------------------------


def _merged(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return merged_extracts(t.staff_active, t.staff_vacations, t.staff_terminations, t.staff_hires)


def merged_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The four HR sheets merged on canonical id, naming each side's source row."""
    return merge_lineage(_merged(spark, root))


def priority_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title and status after the merge, first non-null by sheet order, with supplier."""
    return coalesce_by_priority(_merged(spark, root))


def roster(spark: SparkSession, root: str) -> DataFrame:
    """The unified roster."""
    return BenefitJob.from_folder(spark, root).roster_table()


def roster_columns(spark: SparkSession, root: str) -> DataFrame:
    """The unified roster restricted to the eight fixed columns, in order."""
    return project_roster(roster(spark, root), ROSTER_COLUMNS)


def validated_roster(spark: SparkSession, root: str) -> DataFrame:
    """Eligible roster rows, dates repaired, missing values filled."""
    return BenefitJob.from_folder(spark, root).validated_table()


def eligibility_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every roster row with its three exclusion flags and whether it is kept."""
    job = BenefitJob.from_folder(spark, root)
    return job.flagged.select(
        "employee_id", "job_title", "status", "excluded_role", "on_leave_status", "abroad", "kept"
    )


def removed_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee numbers of the roster rows the eligibility rules remove (the exclusion log)."""
    job = BenefitJob.from_folder(spark, root)
    return job.flagged.where(~F.col("kept")).select("employee_id", "excluded_role", "on_leave_status", "abroad")


def excluded_roles(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root).staff_active
    return a.select(*ROW_ID, "job_title", excluded_role("job_title").alias("excluded_role"))


def leave_statuses(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root).staff_active
    return a.select(*ROW_ID, "status", leave_status("status").alias("on_leave_status"))


def abroad_staff(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root).staff_active
    return a.select(*ROW_ID, "job_title", abroad("job_title").alias("abroad"))


def filled_vacations(spark: SparkSession, root: str) -> DataFrame:
    """Vacation rows with missing text and numbers filled."""
    v = _t(spark, root).staff_vacations
    return fill_missing(v, TEXT_COLUMNS, ("vacation_days",)).select(*ROW_ID, "employee_id", "status", "vacation_days")


def reset_vacations(spark: SparkSession, root: str) -> DataFrame:
    """Vacation days outside 0..60 (or missing) reset to 0, flagged when changed."""
    v = _t(spark, root).staff_vacations
    out = in_range_or_zero("vacation_days")
    return v.select(
        *ROW_ID,
        out.alias("vacation_days"),
        (F.col("vacation_days").isNull() | (F.col("vacation_days") != out)).alias("was_reset"),
    )


def exclusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).exclusion_summary()


def quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).quality_profile()


# -- audits of the extracts ------------------------------------------------------


def _tagged_keys(sheets) -> DataFrame:
    """(EMP_KEY, sheet) of every row with an employee number, over several sheets."""
    parts = [
        keyed(df.select("employee_id", "src_file", "src_row"), side)
        .where(F.col(EMP_KEY).startswith("1"))
        .select(EMP_KEY, F.lit(side).alias("sheet"))
        for side, df in sheets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee numbers repeated within an extract and the merged rows they produce.

    The four sheets' keys are tagged and unioned, then counted per sheet in a
    single aggregation (partial counts before one shuffle); only ids meeting
    the repeat rule are returned.
    """
    t = _t(spark, root)
    tagged = _tagged_keys(
        [("active", t.staff_active), ("vacations", t.staff_vacations),
         ("terminations", t.staff_terminations), ("hires", t.staff_hires)]
    )
    names = {"active": "active_rows", "vacations": "vacation_rows", "terminations": "termination_rows", "hires": "hire_rows"}
    counts = tagged.groupBy(EMP_KEY).agg(
        *[F.count_if(F.col("sheet") == side).alias(n) for side, n in names.items()]
    )
    merged = F.lit(1).cast("bigint")
    for n in names.values():
        merged = merged * F.greatest(F.col(n), F.lit(1))
    cond = (F.col("active_rows") > 1) | (F.col("vacation_rows") > 2) | (F.col("termination_rows") > 1) | (
        F.col("hire_rows") > 1
    )
    return counts.where(cond).select(id_of_key().alias("employee_id"), *names.values(), merged.alias("merged_rows"))


def unmatched_employees(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed in a secondary sheet but absent from the active sheet, with row counts."""
    t = _t(spark, root)
    active = keyed(t.staff_active, "active").select(EMP_KEY).where(F.col(EMP_KEY).startswith("1"))
    listed = _tagged_keys(
        [("vacations", t.staff_vacations), ("terminations", t.staff_terminations), ("hires", t.staff_hires),
         ("leave", t.staff_leave), ("scope", t.rule_scope)]
    ).groupBy("sheet", EMP_KEY).agg(F.count(F.lit(1)).alias("row_count"))
    return listed.join(active, EMP_KEY, "left_anti").select("sheet", id_of_key().alias("employee_id"), "row_count")


# -- benefit stages ----------------------------------------------------------------


def payable_days_stage(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).payable_days_table()


def termination_rule_stage(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).termination_table()


def benefit_pricing_stage(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).pricing_table()


def report_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).daily_rate_table()


def cost_split(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).split_cost_table()


def report_notes(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).notes_table()


def monthly_report(spark: SparkSession, root: str, period: str = "05/2025") -> DataFrame:
    """The monthly meal-voucher report."""
    return BenefitJob.from_folder(spark, root, period=period).report()


def cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).cost_summary()


def rate_audit(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).rate_audit()


def rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Unions the rate sheet does not cover by name or state, with their headcount."""
    return BenefitJob.from_folder(spark, root).rate_gaps()


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    return BenefitJob.from_folder(spark, root).audit()



# -- the same queries as DuckDB SQL over the input tables ---------------------------------

_TITLE = "lower(job_title)"


def _any_of(expr: str, terms: tuple[str, ...]) -> str:
    return "coalesce(" + " OR ".join(f"contains({expr}, '{t}')" for t in terms) + ", false)"


# Director, intern or apprentice titles.
FLAG_EXCLUDED_ROLE_SQL = (
    "SELECT src_file, src_row, job_title, "
    + _any_of(_TITLE, ("diretor", "estagiário", "estagiario", "aprendiz"))
    + " AS excluded_role FROM staff_active"
)

# Leave-of-absence or licence statuses.
FLAG_LEAVE_STATUS_SQL = (
    "SELECT src_file, src_row, status, " + _any_of("lower(status)", ("afast", "licen")) + " AS on_leave_status FROM staff_active"
)

# Titles marking work abroad.
FLAG_ABROAD_SQL = "SELECT src_file, src_row, job_title, " + _any_of(_TITLE, ("exterior",)) + " AS abroad FROM staff_active"

# Vacation rows with missing text and numbers filled.
FILL_MISSING_SQL = """
SELECT src_file, src_row, coalesce(employee_id, 'NÃO INFORMADO') AS employee_id,
       coalesce(status, 'NÃO INFORMADO') AS status, coalesce(vacation_days, 0) AS vacation_days
FROM staff_vacations
"""

# Vacation days outside 0..60 reset to 0.
RESET_OUT_OF_RANGE_SQL = """
SELECT src_file, src_row,
       CASE WHEN vacation_days BETWEEN 0 AND 60 THEN vacation_days ELSE 0 END AS vacation_days,
       NOT coalesce(vacation_days BETWEEN 0 AND 60, false) AND coalesce(vacation_days, -1) <> 0 AS was_reset
FROM staff_vacations
"""

# Raw vacation days summed per canonical employee number.
SUM_VACATION_DAYS_SQL = f"""
SELECT {canon_id("employee_id")} AS employee_id, CAST(coalesce(sum(vacation_days), 0) AS BIGINT) AS vacation_days,
       count(*) AS row_count
FROM staff_vacations WHERE {canon_id("employee_id")} IS NOT NULL GROUP BY 1
"""

# Staff rows whose employee is in the leave list.
FLAG_ON_LEAVE_SQL = f"""
SELECT src_file, src_row, {canon_id("employee_id")} AS employee_id,
       coalesce({canon_id("employee_id")} IN (SELECT {canon_id("employee_id")} FROM staff_leave
                                              WHERE {canon_id("employee_id")} IS NOT NULL), false) AS on_leave
FROM staff_active
"""

# Staff rows the termination rule applies to (everyone when the list is empty).
FLAG_RULE_SCOPE_SQL = f"""
SELECT src_file, src_row, {canon_id("employee_id")} AS employee_id,
       coalesce({canon_id("employee_id")} IN (SELECT {canon_id("employee_id")} FROM rule_scope
                                              WHERE {canon_id("employee_id")} IS NOT NULL), false)
       OR NOT EXISTS (SELECT 1 FROM rule_scope) AS in_scope
FROM staff_active
"""

_SHEETS = (
    ("vacations", "staff_vacations"),
    ("terminations", "staff_terminations"),
    ("hires", "staff_hires"),
    ("leave", "staff_leave"),
    ("scope", "rule_scope"),
)

# Ids in a secondary sheet that the active sheet lacks.
UNMATCHED_EMPLOYEE_AUDIT_SQL = (
    "SELECT sheet, employee_id, count(*) AS row_count FROM ("
    + " UNION ALL ".join(f"SELECT '{n}' AS sheet, {canon_id('employee_id')} AS employee_id FROM {t}" for n, t in _SHEETS)
    + f") WHERE employee_id IS NOT NULL AND employee_id NOT IN "
    f"(SELECT {canon_id('employee_id')} FROM staff_active WHERE {canon_id('employee_id')} IS NOT NULL) "
    "GROUP BY sheet, employee_id"
)


def _counts(table: str, name: str) -> str:
    return (
        f"(SELECT {canon_id('employee_id')} AS employee_id, count(*) AS {name} FROM {table} "
        f"WHERE {canon_id('employee_id')} IS NOT NULL GROUP BY 1)"
    )


# Ids repeated within an extract and the merged rows they produce.
DUPLICATE_EMPLOYEE_AUDIT_SQL = f"""
WITH ids AS (
    SELECT {canon_id('employee_id')} AS employee_id FROM staff_active
    UNION SELECT {canon_id('employee_id')} FROM staff_vacations
    UNION SELECT {canon_id('employee_id')} FROM staff_terminations
    UNION SELECT {canon_id('employee_id')} FROM staff_hires
), c AS (
    SELECT ids.employee_id,
           coalesce(a.active_rows, 0) AS active_rows, coalesce(v.vacation_rows, 0) AS vacation_rows,
           coalesce(t.termination_rows, 0) AS termination_rows, coalesce(h.hire_rows, 0) AS hire_rows
    FROM ids
    LEFT JOIN {_counts('staff_active', 'active_rows')} a USING (employee_id)
    LEFT JOIN {_counts('staff_vacations', 'vacation_rows')} v USING (employee_id)
    LEFT JOIN {_counts('staff_terminations', 'termination_rows')} t USING (employee_id)
    LEFT JOIN {_counts('staff_hires', 'hire_rows')} h USING (employee_id)
    WHERE ids.employee_id IS NOT NULL
)
SELECT employee_id, active_rows, vacation_rows, termination_rows, hire_rows,
       greatest(active_rows, 1) * greatest(vacation_rows, 1) * greatest(termination_rows, 1)
           * greatest(hire_rows, 1) AS merged_rows
FROM c WHERE active_rows > 1 OR vacation_rows > 2 OR termination_rows > 1 OR hire_rows > 1
"""


def _present(col: str) -> str:
    return f"nullif({trim_ws(col)}, '')"


# First present of city, state, uf and which one.
FIRST_PRESENT_SQL = f"""
SELECT src_file, src_row, coalesce({_present('city')}, {_present('state')}, {_present('uf')}) AS place,
       CASE WHEN {_present('city')} IS NOT NULL THEN 'city' WHEN {_present('state')} IS NOT NULL THEN 'state'
            WHEN {_present('uf')} IS NOT NULL THEN 'uf' END AS place_from
FROM staff_active
"""

_MONEY = (
    "regexp_replace(replace(replace(" + trim_ws("replace(replace(rate_text, 'R$', ''), chr(160), '')")
    + ", '.', ''), ',', '.'), '[^0-9.-]', '', 'g')"
)
_AMOUNT = f"coalesce(TRY_CAST({_MONEY} AS DECIMAL(18,6)), CAST(0 AS DECIMAL(18,6)))"

# Typed money text parsed to a number.
CLEAN_MONEY_SQL = f"SELECT src_row, rate_text, {_AMOUNT} AS amount FROM union_rates"

# Parsed amounts rescaled into 10..100.
REPAIR_SCALE_SQL = f"""
SELECT src_row, amount, CAST(CASE
        WHEN amount > 0 AND amount BETWEEN 10 AND 100 THEN amount
        WHEN amount > 0 AND amount BETWEEN 100 AND 1000 THEN amount / 10
        WHEN amount > 0 AND amount BETWEEN 1000 AND 10000 THEN amount / 100
        WHEN amount > 0 AND amount BETWEEN 10000 AND 100000 THEN amount / 1000
        ELSE amount END AS DECIMAL(18,6)) AS rate
FROM (SELECT src_row, {_AMOUNT} AS amount FROM union_rates)
"""

_CODES = ("AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA", "PB", "PR", "PE",
          "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO")
_CODE_LIST = "[" + ", ".join(f"'{c}'" for c in _CODES) + "]"

# Standalone state codes inside each union name.
EXTRACT_STATE_TOKENS_SQL = f"""
SELECT src_file, src_row, union_name,
       coalesce(list_filter(regexp_split_to_array(upper({trim_ws('union_name')}), '[^\\p{{L}}\\p{{N}}_]+'),
                            lambda w: length(w) = 2 AND list_contains({_CODE_LIST}, w)), []) AS tokens
FROM staff_active
"""

# Accent-, case- and spacing-insensitive keys of union names.
NORMALIZE_KEYS_SQL = f"SELECT src_file, src_row, union_name, {norm_key('union_name')} AS union_key FROM staff_active"

_DAYS_KEY = f"upper({trim_ws('union_name')})"

# The working-days sheet by key: last value, first position.
KEEP_LAST_PER_KEY_SQL = f"""
SELECT union_key, base_days, position, row_count FROM (
    SELECT {_DAYS_KEY} AS union_key, base_days,
           min(src_row) OVER (PARTITION BY {_DAYS_KEY}) AS position,
           count(*) OVER (PARTITION BY {_DAYS_KEY}) AS row_count,
           row_number() OVER (PARTITION BY {_DAYS_KEY} ORDER BY src_row DESC) AS rn
    FROM union_days WHERE {_DAYS_KEY} IS NOT NULL AND {_DAYS_KEY} <> ''
) WHERE rn = 1
"""

# Union working days attached to each staff row.
LOOKUP_BASE_DAYS_SQL = f"""
SELECT a.src_file, a.src_row, a.union_name, CAST(coalesce(d.base_days, 0) AS INTEGER) AS base_days,
       d.union_key IS NOT NULL AS matched
FROM staff_active a LEFT JOIN ({KEEP_LAST_PER_KEY_SQL}) d ON upper({trim_ws('a.union_name')}) = d.union_key
"""

_TD = trim_ws("termination_date")


def repair_date_sql(t: str) -> str:
    """ISO (optional time), day-first or serial text to a date, else NULL."""
    return f"""(CASE
        WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
             AND coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d')) IS NOT NULL
            THEN CAST(coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d')) AS DATE)
        WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({t}, '%d/%m/%Y') IS NOT NULL
            THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE)
        WHEN regexp_full_match({t}, '[0-9]{{1,6}}') THEN DATE '1899-12-30' + CAST({t} AS INTEGER)
    END)"""


# Termination dates parsed.
REPAIR_DATES_SQL = f"SELECT src_file, src_row, termination_date, {repair_date_sql(_TD)} AS parsed_date FROM staff_terminations"

# Hire dates rendered dd/MM/yyyy.
FORMAT_REPORT_DATES_SQL = (
    f"SELECT src_file, src_row, hire_date, coalesce(strftime({repair_date_sql(trim_ws('hire_date'))}, '%d/%m/%Y'), '') "
    "AS hire_text FROM staff_hires"
)

# Each employee's first termination row.
LOOKUP_FIRST_TERMINATION_SQL = f"""
SELECT employee_id, src_file, src_row, termination_date, termination_notice,
       {repair_date_sql(_TD)} AS parsed_date,
       coalesce(upper({trim_ws('termination_notice')}) = 'OK', false) AS notice_ok
FROM (
    SELECT *, {canon_id('employee_id')} AS cid,
           row_number() OVER (PARTITION BY {canon_id('employee_id')} ORDER BY src_file, src_row) AS rn
    FROM staff_terminations
) t(employee_id_raw, termination_date, termination_notice, src_file, src_row, employee_id, rn)
WHERE rn = 1 AND employee_id IS NOT NULL
"""


# -- the roster pipeline as DuckDB SQL ------------------------------------------------------

def _sheet(table: str, cols: str) -> str:
    return f"(SELECT {canon_id('employee_id')} AS id, {cols}, src_file, src_row FROM {table})"


_MERGED = f"""
    SELECT coalesce(a.id, v.id, t.id, h.id) AS employee_id,
           a.src_file AS active_file, a.src_row AS active_row, v.src_file AS vacation_file, v.src_row AS vacation_row,
           t.src_file AS termination_file, t.src_row AS termination_row, h.src_file AS hire_file, h.src_row AS hire_row,
           a.job_title AS a_job_title, a.status AS a_status, a.union_name, a.uf, a.state, a.city,
           v.status AS v_status, v.vacation_days, t.termination_date, t.termination_notice,
           h.hire_date AS h_hire_date, h.job_title AS h_job_title
    FROM {_sheet('staff_active', 'job_title, status, union_name, uf, state, city')} a
    FULL JOIN {_sheet('staff_vacations', 'status, vacation_days')} v ON a.id = v.id
    FULL JOIN {_sheet('staff_terminations', 'termination_date, termination_notice')} t ON coalesce(a.id, v.id) = t.id
    FULL JOIN {_sheet('staff_hires', 'hire_date, job_title')} h ON coalesce(a.id, v.id, t.id) = h.id
"""

# The four extracts fully outer joined on canonical id, naming each side's source row.
MERGE_EXTRACTS_SQL = f"""
SELECT employee_id, active_file, active_row, vacation_file, vacation_row, termination_file, termination_row,
       hire_file, hire_row
FROM ({_MERGED})
"""

# Title and status after the merge, first non-null by sheet order, with the supplying sheet.
COALESCE_BY_PRIORITY_SQL = f"""
SELECT employee_id, active_row, vacation_row, termination_row, hire_row, active_file, vacation_file,
       termination_file, hire_file,
       coalesce(a_job_title, h_job_title) AS job_title,
       CASE WHEN a_job_title IS NOT NULL THEN 'active' WHEN h_job_title IS NOT NULL THEN 'hires' END AS job_title_from,
       coalesce(a_status, v_status) AS status,
       CASE WHEN a_status IS NOT NULL THEN 'active' WHEN v_status IS NOT NULL THEN 'vacations' END AS status_from
FROM ({_MERGED})
"""

_ROSTER = f"""
    SELECT employee_id, {repair_date_sql(trim_ws('h_hire_date'))} AS hire_date,
           coalesce(a_job_title, h_job_title) AS job_title, coalesce(a_status, v_status) AS status,
           vacation_days, union_name, termination_date, termination_notice, uf, state, city
    FROM ({_MERGED})
"""

# The unified roster.
ROSTER_BUILD_SQL = f"SELECT * FROM ({_ROSTER})"

# The unified roster's eight fixed columns.
PROJECT_ROSTER_SQL = (
    "SELECT employee_id, hire_date, job_title, status, vacation_days, union_name, termination_date, "
    f"termination_notice FROM ({_ROSTER})"
)

_FLAGS = f"""
    SELECT *, {_any_of(_TITLE, ("diretor", "estagiário", "estagiario", "aprendiz"))} AS excluded_role,
           {_any_of("lower(status)", ("afast", "licen"))} AS on_leave_status,
           {_any_of(_TITLE, ("exterior",))} AS abroad
    FROM ({_ROSTER})
"""

# Roster rows with the three exclusion flags.
FILTER_ELIGIBLE_SQL = f"""
SELECT employee_id, job_title, status, excluded_role, on_leave_status, abroad,
       NOT (excluded_role OR on_leave_status OR abroad) AS kept
FROM ({_FLAGS})
"""

# Input rows, hits per rule, removed and kept rows.
EXCLUSION_SUMMARY_SQL = f"""
SELECT count(*) AS input_rows, count_if(excluded_role) AS by_role, count_if(on_leave_status) AS by_status,
       count_if(abroad) AS by_abroad, count_if(excluded_role OR on_leave_status OR abroad) AS removed,
       count_if(NOT (excluded_role OR on_leave_status OR abroad)) AS kept
FROM ({_FLAGS})
"""

_NI = "'NÃO INFORMADO'"
_VALIDATED = f"""
    SELECT coalesce(employee_id, {_NI}) AS employee_id, hire_date, coalesce(job_title, {_NI}) AS job_title,
           coalesce(status, {_NI}) AS status,
           CASE WHEN coalesce(vacation_days, 0) BETWEEN 0 AND 60 THEN coalesce(vacation_days, 0) ELSE 0 END
               AS vacation_days,
           coalesce(union_name, {_NI}) AS union_name, {repair_date_sql(trim_ws('termination_date'))} AS termination_date,
           coalesce(termination_notice, {_NI}) AS termination_notice, coalesce(uf, {_NI}) AS uf,
           coalesce(state, {_NI}) AS state, coalesce(city, {_NI}) AS city, employee_id AS _id
    FROM ({_FLAGS})
    WHERE NOT (excluded_role OR on_leave_status OR abroad)
"""

_VALIDATED_COLUMNS = (
    "employee_id, hire_date, job_title, status, vacation_days, union_name, termination_date, termination_notice, "
    "uf, state, city"
)

# Eligible roster rows, dates repaired, missing values filled, vacations reset.
ROSTER_VALIDATION_SQL = f"SELECT {_VALIDATED_COLUMNS} FROM ({_VALIDATED})"

_DAYS = f"""
    SELECT r.*, CAST(coalesce(d.base_days, 0) AS INTEGER) AS base,
           coalesce(vs.vac, 0) AS vac, lv.id IS NOT NULL AS on_leave
    FROM ({_VALIDATED}) r
    LEFT JOIN ({KEEP_LAST_PER_KEY_SQL}) d ON upper({trim_ws('r.union_name')}) = d.union_key
    LEFT JOIN (SELECT {canon_id('employee_id')} AS id, sum(vacation_days) AS vac FROM staff_vacations
               WHERE {canon_id('employee_id')} IS NOT NULL GROUP BY 1) vs ON r._id = vs.id
    LEFT JOIN (SELECT DISTINCT {canon_id('employee_id')} AS id FROM staff_leave) lv ON r._id = lv.id
"""

_WITH_DAYS = f"""
    SELECT *, CAST(greatest((CASE WHEN termination_date IS NOT NULL THEN floor(base / 2) ELSE base END)
                            - vac - (CASE WHEN on_leave THEN base ELSE 0 END), 0) AS INTEGER) AS days
    FROM ({_DAYS})
"""

# Validated roster rows with their payable days.
PAYABLE_DAYS_STAGE_SQL = f"SELECT {_VALIDATED_COLUMNS}, days FROM ({_WITH_DAYS})"

_FIRST_TERMINATION = f"""
    SELECT id, {repair_date_sql(trim_ws('termination_date'))} AS d,
           coalesce(upper({trim_ws('termination_notice')}) = 'OK', false) AS ok
    FROM (SELECT {canon_id('employee_id')} AS id, termination_date, termination_notice,
                 row_number() OVER (PARTITION BY {canon_id('employee_id')} ORDER BY src_file, src_row) AS rn
          FROM staff_terminations)
    WHERE rn = 1 AND id IS NOT NULL
"""

_SCOPE_IDS = f"SELECT DISTINCT {canon_id('employee_id')} AS id FROM rule_scope WHERE {canon_id('employee_id')} IS NOT NULL"

_AFTER_RULE = f"""
    SELECT {_VALIDATED_COLUMNS},
           CAST(CASE WHEN in_scope AND ft.ok AND ft.d IS NOT NULL AND day(ft.d) <= 15 THEN 0
                     WHEN in_scope AND ft.ok AND ft.d IS NOT NULL THEN floor(days / 2)
                     ELSE days END AS INTEGER) AS days
    FROM (SELECT w.*, (w._id IN ({_SCOPE_IDS})) IS TRUE OR NOT EXISTS (SELECT 1 FROM rule_scope) AS in_scope
          FROM ({_WITH_DAYS}) w) x
    LEFT JOIN ({_FIRST_TERMINATION}) ft ON x._id = ft.id
"""

# Payable days after the notified-termination cutoff rule.
TERMINATION_RULE_STAGE_SQL = f"SELECT * FROM ({_AFTER_RULE})"


# -- the rate dimension and cascades as DuckDB SQL ------------------------------------------

_STATE_ROWS = ", ".join(
    f"('{c}', '{n}')" for c, n in (
        ("AC", "ACRE"), ("AL", "ALAGOAS"), ("AP", "AMAPA"), ("AM", "AMAZONAS"), ("BA", "BAHIA"), ("CE", "CEARA"),
        ("DF", "DISTRITO FEDERAL"), ("ES", "ESPIRITO SANTO"), ("GO", "GOIAS"), ("MA", "MARANHAO"),
        ("MT", "MATO GROSSO"), ("MS", "MATO GROSSO DO SUL"), ("MG", "MINAS GERAIS"), ("PA", "PARA"),
        ("PB", "PARAIBA"), ("PR", "PARANA"), ("PE", "PERNAMBUCO"), ("PI", "PIAUI"), ("RJ", "RIO DE JANEIRO"),
        ("RN", "RIO GRANDE DO NORTE"), ("RS", "RIO GRANDE DO SUL"), ("RO", "RONDONIA"), ("RR", "RORAIMA"),
        ("SC", "SANTA CATARINA"), ("SP", "SAO PAULO"), ("SE", "SERGIPE"), ("TO", "TOCANTINS"),
    )
)

_RATE = (
    "CAST(CASE WHEN a > 0 AND a BETWEEN 10 AND 100 THEN a WHEN a > 0 AND a BETWEEN 100 AND 1000 THEN a / 10 "
    "WHEN a > 0 AND a BETWEEN 1000 AND 10000 THEN a / 100 WHEN a > 0 AND a BETWEEN 10000 AND 100000 THEN a / 1000 "
    "ELSE a END AS DECIMAL(18,6))"
)

_DIMENSION = f"""
    states(code, name) AS (VALUES {_STATE_ROWS}),
    vals AS (
        SELECT upper({trim_ws('rate_key')}) AS raw_key, src_row, {_RATE} AS rate
        FROM (SELECT rate_key, src_row, {_AMOUNT} AS a FROM union_rates)
        WHERE nullif({trim_ws('rate_key')}, '') IS NOT NULL
    ),
    keyed AS (SELECT raw_key, {norm_key('raw_key')} AS norm_key, src_row, rate FROM vals),
    rawk AS (SELECT raw_key AS k, arg_max(rate, src_row) AS rate, min(src_row) AS first_row FROM keyed GROUP BY 1),
    normk AS (SELECT norm_key AS k, arg_max(rate, src_row) AS rate, min(src_row) AS first_row FROM keyed GROUP BY 1),
    alias AS (SELECT s.code AS k, n.rate, n.first_row AS alias_order FROM normk n JOIN states s ON n.k = s.name),
    dim0 AS (
        SELECT 'raw' AS kind, coalesce(r.k, a.k) AS k, coalesce(a.rate, r.rate) AS rate,
               CASE WHEN r.k IS NOT NULL THEN 0 ELSE 1 END AS g, coalesce(r.first_row, a.alias_order) AS o
        FROM rawk r FULL JOIN alias a ON r.k = a.k
        UNION ALL
        SELECT 'norm', coalesce(n.k, a.k), coalesce(a.rate, n.rate),
               CASE WHEN n.k IS NOT NULL THEN 0 ELSE 1 END, coalesce(n.first_row, a.alias_order)
        FROM normk n FULL JOIN alias a ON n.k = a.k
    ),
    dim AS (
        SELECT kind, k AS lookup_key, CAST(rate AS DECIMAL(18,6)) AS rate,
               CAST(row_number() OVER (PARTITION BY kind ORDER BY g, o) AS INTEGER) AS position
        FROM dim0
    )
"""

# The daily-rate lookup under raw and normalized keys with state-code aliases.
BUILD_RATE_DIMENSION_SQL = f"WITH {_DIMENSION} SELECT kind, lookup_key, rate, position FROM dim"

def _cascade_ctes(source: str) -> str:
    """CTEs matching each row of ``source`` (src_file, src_row, union_name, state, uf) against ``dim``."""
    return _STAFF.replace("FROM staff_active\n", f"FROM {source}\n")


_STAFF = f"""
    staff AS (
        SELECT src_file, src_row, union_name, state, uf,
               nullif(upper({trim_ws('union_name')}), '') AS u, {norm_key('union_name')} AS n
        FROM staff_active
    ),
    exact AS (
        SELECT s.src_file, s.src_row, r.rate AS raw_rate, nr.rate AS norm_rate
        FROM staff s
        LEFT JOIN dim r ON r.kind = 'raw' AND r.lookup_key = s.u
        LEFT JOIN dim nr ON nr.kind = 'norm' AND nr.lookup_key = s.n AND s.u IS NOT NULL
    ),
    place AS (
        SELECT src_file, src_row, 0 AS ci, upper({trim_ws('state')}) AS r FROM staff WHERE state IS NOT NULL
        UNION ALL
        SELECT src_file, src_row, 1, upper({trim_ws('uf')}) FROM staff WHERE uf IS NOT NULL
    ),
    place_cands AS (
        SELECT src_file, src_row, ci, 0 AS cj, r AS k FROM place
        UNION ALL SELECT src_file, src_row, ci, 1, {norm_key('r')} FROM place
        UNION ALL SELECT p.src_file, p.src_row, p.ci, 2, s.name FROM place p JOIN states s ON s.code = p.r
    ),
    by_state AS (
        SELECT src_file, src_row,
               arg_min(d.rate, [c.ci, c.cj, CASE WHEN d.kind = 'raw' THEN 0 ELSE 1 END]) AS rate,
               arg_min('_estado_column' || CASE WHEN d.kind = 'raw' THEN '' ELSE '_norm' END || ':'
                       || CASE WHEN c.ci = 0 THEN 'ESTADO' ELSE 'UF' END,
                       [c.ci, c.cj, CASE WHEN d.kind = 'raw' THEN 0 ELSE 1 END]) AS reason
        FROM place_cands c JOIN dim d ON d.lookup_key = c.k
        GROUP BY src_file, src_row
    ),
    toks AS (
        SELECT src_file, src_row, unnest(t) AS tok, generate_subscripts(t, 1) AS p FROM (
            SELECT src_file, src_row,
                   list_filter(regexp_split_to_array(upper({trim_ws('union_name')}), '[^\\p{{L}}\\p{{N}}_]+'),
                               lambda w: length(w) = 2 AND list_contains({_CODE_LIST}, w)) AS t
            FROM staff WHERE n <> '')
    ),
    tok_cands AS (
        SELECT src_file, src_row, p, tok, 0 AS cj, tok AS k FROM toks
        UNION ALL SELECT t.src_file, t.src_row, t.p, t.tok, 1, s.name FROM toks t JOIN states s ON s.code = t.tok
    ),
    by_token AS (
        SELECT src_file, src_row,
               arg_min(c.tok, [c.p, c.cj, CASE WHEN d.kind = 'raw' THEN 0 ELSE 1 END]) AS token,
               arg_min(d.rate, [c.p, c.cj, CASE WHEN d.kind = 'raw' THEN 0 ELSE 1 END]) AS rate,
               arg_min('_uf_in_sindicato' || CASE WHEN d.kind = 'raw' THEN '' ELSE '_norm' END || ':' || c.tok,
                       [c.p, c.cj, CASE WHEN d.kind = 'raw' THEN 0 ELSE 1 END]) AS reason
        FROM tok_cands c JOIN dim d ON d.lookup_key = c.k
        GROUP BY src_file, src_row
    ),
    by_sub AS (
        SELECT s.src_file, s.src_row, arg_min(d.lookup_key, d.position) AS matched_key,
               arg_min(d.rate, d.position) AS rate
        FROM staff s JOIN dim d ON d.kind = 'norm' AND d.lookup_key <> '' AND s.n <> '' AND contains(s.n, d.lookup_key)
        GROUP BY s.src_file, s.src_row
    )
"""

# Rate of each staff row by exact union name, raw and normalized.
MATCH_RATE_EXACT_SQL = f"""
WITH {_DIMENSION}, {_STAFF}
SELECT s.src_file, s.src_row, s.union_name, e.raw_rate, e.norm_rate
FROM staff s JOIN exact e USING (src_file, src_row)
"""

# Rate of each staff row from its state name or code columns.
MATCH_RATE_BY_STATE_SQL = f"""
WITH {_DIMENSION}, {_STAFF}
SELECT s.src_file, s.src_row, s.state, s.uf, b.rate, 'match' || b.reason AS reason
FROM staff s LEFT JOIN by_state b USING (src_file, src_row)
"""

# Rate from the leftmost state code in the union name that has a rate.
MATCH_RATE_BY_TOKEN_SQL = f"""
WITH {_DIMENSION}, {_STAFF}
SELECT s.src_file, s.src_row, s.union_name, b.token, b.rate, 'match' || b.reason AS reason
FROM staff s LEFT JOIN by_token b USING (src_file, src_row)
"""

# Rate from the first normalized rate key contained in the normalized union name.
MATCH_RATE_BY_SUBSTRING_SQL = f"""
WITH {_DIMENSION}, {_STAFF}
SELECT s.src_file, s.src_row, s.union_name, b.matched_key, b.rate, 'match_substring_norm:' || b.matched_key AS reason
FROM staff s LEFT JOIN by_sub b USING (src_file, src_row)
"""

# The pricing cascade over staff rows.
RESOLVE_RATE_SQL = f"""
WITH {_DIMENSION}, {_STAFF}
SELECT s.src_file, s.src_row, s.union_name,
       CAST(CASE WHEN e.raw_rate IS NOT NULL THEN e.raw_rate WHEN bs.rate IS NOT NULL THEN bs.rate
                 WHEN bt.rate IS NOT NULL THEN bt.rate WHEN sb.rate IS NOT NULL THEN sb.rate ELSE 0 END
            AS DECIMAL(18,6)) AS rate,
       CASE WHEN e.raw_rate IS NOT NULL THEN 'match_exact_sindicato' WHEN bs.rate IS NOT NULL THEN 'match' || bs.reason
            WHEN bt.rate IS NOT NULL THEN 'match' || bt.reason
            WHEN sb.rate IS NOT NULL THEN 'match_substring_norm:' || sb.matched_key ELSE 'no_match' END AS reason
FROM staff s JOIN exact e USING (src_file, src_row)
LEFT JOIN by_state bs USING (src_file, src_row) LEFT JOIN by_token bt USING (src_file, src_row)
LEFT JOIN by_sub sb USING (src_file, src_row)
"""

# The report-stage cascade over staff rows.
RESOLVE_DISPLAY_RATE_SQL = f"""
WITH {_DIMENSION}, {_STAFF}
SELECT s.src_file, s.src_row, {trim_ws('s.union_name')} AS union_name,
       CAST(CASE WHEN e.raw_rate IS NOT NULL THEN e.raw_rate WHEN e.norm_rate IS NOT NULL THEN e.norm_rate
                 WHEN bs.rate IS NOT NULL THEN bs.rate WHEN bt.rate IS NOT NULL THEN bt.rate
                 WHEN sb.rate IS NOT NULL THEN sb.rate ELSE 0 END AS DECIMAL(18,6)) AS rate,
       CASE WHEN e.raw_rate IS NOT NULL THEN 'fallback_by_sindicato_raw'
            WHEN e.norm_rate IS NOT NULL THEN 'fallback_by_sindicato_norm'
            WHEN bs.rate IS NOT NULL THEN 'fallback' || bs.reason WHEN bt.rate IS NOT NULL THEN 'fallback' || bt.reason
            WHEN sb.rate IS NOT NULL THEN 'fallback_substring_norm:' || sb.matched_key ELSE 'no_valor_found' END AS reason
FROM staff s JOIN exact e USING (src_file, src_row)
LEFT JOIN by_state bs USING (src_file, src_row) LEFT JOIN by_token bt USING (src_file, src_row)
LEFT JOIN by_sub sb USING (src_file, src_row)
"""


# -- the benefit stages after pricing as DuckDB SQL -------------------------------------------

_PRICED = f"""
WITH {_DIMENSION},
    stage AS MATERIALIZED (SELECT *, 'row' AS src_file, row_number() OVER () AS src_row FROM ({_AFTER_RULE})),
    {_cascade_ctes("stage")},
    priced AS (
        SELECT st.*,
               CAST(CASE WHEN e.raw_rate IS NOT NULL THEN e.raw_rate WHEN bs.rate IS NOT NULL THEN bs.rate
                         WHEN bt.rate IS NOT NULL THEN bt.rate WHEN sb.rate IS NOT NULL THEN sb.rate ELSE 0 END
                    AS DECIMAL(18,6)) AS rate,
               CASE WHEN e.raw_rate IS NOT NULL THEN 'match_exact_sindicato'
                    WHEN bs.rate IS NOT NULL THEN 'match' || bs.reason WHEN bt.rate IS NOT NULL THEN 'match' || bt.reason
                    WHEN sb.rate IS NOT NULL THEN 'match_substring_norm:' || sb.matched_key ELSE 'no_match' END AS reason,
               CAST(CASE WHEN e.raw_rate IS NOT NULL THEN e.raw_rate WHEN e.norm_rate IS NOT NULL THEN e.norm_rate
                         WHEN bs.rate IS NOT NULL THEN bs.rate WHEN bt.rate IS NOT NULL THEN bt.rate
                         WHEN sb.rate IS NOT NULL THEN sb.rate ELSE 0 END AS DECIMAL(18,6)) AS display_rate,
               CASE WHEN e.raw_rate IS NOT NULL THEN 'fallback_by_sindicato_raw'
                    WHEN e.norm_rate IS NOT NULL THEN 'fallback_by_sindicato_norm'
                    WHEN bs.rate IS NOT NULL THEN 'fallback' || bs.reason WHEN bt.rate IS NOT NULL THEN 'fallback' || bt.reason
                    WHEN sb.rate IS NOT NULL THEN 'fallback_substring_norm:' || sb.matched_key
                    ELSE 'no_valor_found' END AS display_reason
        FROM stage st JOIN exact e USING (src_file, src_row)
        LEFT JOIN by_state bs USING (src_file, src_row) LEFT JOIN by_token bt USING (src_file, src_row)
        LEFT JOIN by_sub sb USING (src_file, src_row)
    ),
    rated AS (
        SELECT *, CAST(rate * days AS DECIMAL(18,6)) AS total,
               CASE WHEN days > 0 THEN rate ELSE display_rate END AS daily_rate,
               CASE WHEN days > 0 THEN 'calc_from_total' ELSE display_reason END AS method,
               CAST(CASE WHEN days > 0 THEN rate * days ELSE display_rate * days END AS DECIMAL(18,6)) AS day_total
        FROM priced
    ),
    noted AS (
        SELECT *, concat_ws(' | ',
            CASE WHEN {trim_ws('union_name')} = '' OR lower({trim_ws('union_name')}) = 'nan'
                 THEN 'Sindicato não informado' END,
            CASE WHEN days = 0 THEN 'Sem dias úteis no período' END,
            CASE WHEN method = 'no_valor_found' THEN 'Valor unitário do sindicato/estado não encontrado' END,
            CASE WHEN starts_with(method, 'fallback_') AND (contains(method, 'estado_column')
                                                             OR contains(method, 'uf_in_sindicato'))
                      THEN 'Valor diário obtido por fallback (UF/Estado)'
                 WHEN starts_with(method, 'fallback_') AND contains(method, 'substring')
                      THEN 'Valor diário obtido por fallback (substring)'
                 WHEN starts_with(method, 'fallback_') THEN 'Valor diário obtido por fallback' END,
            CASE WHEN upper({trim_ws('termination_notice')}) = 'OK' AND termination_date IS NOT NULL
                      AND day(termination_date) <= 15 THEN 'Desligamento comunicado até dia 15'
                 WHEN upper({trim_ws('termination_notice')}) = 'OK' AND termination_date IS NOT NULL
                      THEN 'Desligamento após dia 15 (proporcional)' END) AS notes,
               CAST(round(daily_rate, 2) AS DECIMAL(18,2)) AS rate_cents,
               CAST(round(day_total, 2) AS DECIMAL(18,2)) AS total_cents
        FROM rated
    ),
    split AS (
        SELECT *, CAST(round(total_cents * 0.8, 2) AS DECIMAL(18,2)) AS employer_cost,
               CAST(round(total_cents * 0.2, 2) AS DECIMAL(18,2)) AS employee_deduction
        FROM noted
    )
"""

# Pricing stage: stage rows with the cascade's rate, the exact total and the reason.
BENEFIT_PRICING_STAGE_SQL = _PRICED + f"SELECT {_VALIDATED_COLUMNS}, days, rate, total, reason FROM rated"

# Report-stage daily rate and method.
DAILY_RATE_SQL = _PRICED + (
    "SELECT employee_id, union_name, days, CAST(daily_rate AS DECIMAL(18,6)) AS daily_rate, "
    "day_total AS total, method FROM rated"
)

# Cents rounding and the 80/20 split.
SPLIT_COST_SQL = _PRICED + (
    "SELECT employee_id, rate_cents AS daily_rate, total_cents AS total, employer_cost, employee_deduction FROM split"
)

# Remarks of each report row.
ANNOTATE_NOTES_SQL = _PRICED + "SELECT employee_id, days, method, notes FROM noted"

# The monthly report for 05/2025.
MONTHLY_BENEFIT_REPORT_SQL = _PRICED + f"""
SELECT employee_id, coalesce(strftime(hire_date, '%d/%m/%Y'), '') AS hire_date, {trim_ws('union_name')} AS union_name,
       '05/2025' AS period, days, rate_cents AS daily_rate, total_cents AS total, employer_cost, employee_deduction,
       notes
FROM split
"""

# Report totals per period and union.
BENEFIT_COST_SUMMARY_SQL = f"""
SELECT period, union_name, count(*) AS row_count, count(DISTINCT employee_id) AS employees,
       CAST(sum(days) AS BIGINT) AS days, CAST(sum(total) AS DECIMAL(28,2)) AS total,
       CAST(sum(employer_cost) AS DECIMAL(28,2)) AS employer_cost,
       CAST(sum(employee_deduction) AS DECIMAL(28,2)) AS employee_deduction
FROM ({MONTHLY_BENEFIT_REPORT_SQL}) GROUP BY period, union_name
"""

# Priced rows per cascade reason.
RATE_RESOLUTION_AUDIT_SQL = f"""
SELECT reason, split_part(reason, ':', 1) AS tier, count(*) AS row_count, count(DISTINCT union_name) AS unions,
       CAST(sum(days) AS BIGINT) AS days, CAST(sum(total) AS DECIMAL(28,6)) AS total
FROM ({BENEFIT_PRICING_STAGE_SQL}) GROUP BY reason
"""

# Unions priced by substring or not at all.
RATE_SHEET_GAPS_SQL = f"""
SELECT union_name, reason, count(*) AS row_count, count(DISTINCT employee_id) AS employees,
       CAST(sum(days) AS BIGINT) AS days, CAST(sum(total) AS DECIMAL(28,6)) AS total
FROM ({BENEFIT_PRICING_STAGE_SQL})
WHERE split_part(reason, ':', 1) IN ('match_substring_norm', 'no_match')
GROUP BY union_name, reason
"""
