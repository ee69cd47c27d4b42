"""Benefit stages: payable days, termination cutoff, pricing, report and audit.

Every stage adds columns to the validated roster; none removes or adds rows.
Per-employee facts (vacation sums, leave list, scope list, first termination
row) are pre-aggregated with partial (map-side) aggregation and joined on
the roster's employee key, which the roster is already hash-partitioned by,
so these joins shuffle only the small aggregated side.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beneflux.functions.dates import format_report_date, repair_date
from beneflux.functions.money import RATE_TYPE, round_cents
from beneflux.functions.text import strip_upper, ustrip
from beneflux.operators.rates import with_prices
from beneflux.operators.roster import EMP_KEY, SALT, keyed, with_salts


@dataclass(frozen=True)
class BenefitPolicy:
    """Switches of the benefit rules.

    ``cutoff_day``: a notified termination on or before this day of month
    zeroes the days, a later one halves them.  ``employer_share`` of the
    rounded total is the employer's cost.  ``deduct_vacation=False`` keeps
    vacation days from reducing payable days; ``halve_once=True`` skips the
    second halving of late notified terminations, which a row's termination
    date has halved before; ``whole_word_rates=True``
    lets the substring tier of the rate cascade match whole words only.
    """

    cutoff_day: int = 15
    employer_share: Decimal = Decimal("0.8")
    deduct_vacation: bool = True
    halve_once: bool = False
    whole_word_rates: bool = False


DEFAULT_BENEFIT_POLICY = BenefitPolicy()


# ---------------------------------------------------------------------------
# lookups and per-employee facts
# ---------------------------------------------------------------------------


def keep_last_per_key(df: DataFrame, key: Column, value: str, order: str = "src_row") -> DataFrame:
    """One row per non-empty key: the value of its last row, the key's first position."""
    return (
        df.select(key.alias("union_key"), F.col(value), F.col(order))
        .where(F.col("union_key").isNotNull() & (F.col("union_key") != ""))
        .groupBy("union_key")
        .agg(
            F.max_by(value, order).alias(value),
            F.min(order).alias("position"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def working_days_dimension(union_days: DataFrame) -> DataFrame:
    """Union working days keyed by trimmed, upper-cased name (last row wins)."""
    return keep_last_per_key(union_days, strip_upper("union_name"), "base_days")


def with_base_days(df: DataFrame, working_days: DataFrame, union_col: str = "union_name") -> DataFrame:
    """Attach ``base_days`` (0 on a miss or null) and ``base_matched``."""
    dim = working_days_dimension(working_days).select(
        F.col("union_key").alias("_union_key"),
        F.col("base_days").alias("_base_days"),
        F.lit(True).alias("_base_matched"),
    )
    return (
        df.withColumn("_union_key", strip_upper(union_col))
        .join(dim, "_union_key", "left")
        .withColumn("base_days", F.coalesce("_base_days", F.lit(0)).cast("int"))
        .withColumn("base_matched", F.coalesce("_base_matched", F.lit(False)))
        .drop("_union_key", "_base_days", "_base_matched")
    )


def real_keys(df: DataFrame, side: str) -> DataFrame:
    """Rows of a sheet that carry an employee id, keyed."""
    return keyed(df, side).where(F.col(EMP_KEY).startswith("1"))


def vacation_sums(vacations: DataFrame) -> DataFrame:
    """Raw vacation days summed per employee (nulls ignored, 0 if all null) and row count."""
    return real_keys(vacations, "vacations").groupBy(EMP_KEY).agg(
        F.coalesce(F.sum("vacation_days"), F.lit(0)).cast("bigint").alias("vacation_sum"),
        F.count(F.lit(1)).alias("vacation_rows"),
    )


def key_set(df: DataFrame, side: str, flag: str) -> DataFrame:
    """Distinct employee keys of a list, with a true ``flag`` column."""
    return real_keys(df, side).select(EMP_KEY).distinct().withColumn(flag, F.lit(True))


def first_terminations(terminations: DataFrame) -> DataFrame:
    """Each employee's first termination row by (src_file, src_row), parsed.

    ``min_by`` is a partial aggregate, so hot employees are pre-reduced
    map-side before the shuffle (a window would sort every row instead).
    """
    first = (
        real_keys(terminations, "terminations")
        .groupBy(EMP_KEY)
        .agg(
            F.min_by(
                F.struct("termination_date", "termination_notice", "src_file", "src_row"),
                F.struct("src_file", "src_row"),
            ).alias("t")
        )
    )
    return first.select(
        EMP_KEY,
        F.col("t.src_file").alias("term_file"),
        F.col("t.src_row").alias("term_row"),
        F.col("t.termination_date").alias("term_date_text"),
        F.col("t.termination_notice").alias("term_notice"),
        repair_date("t.termination_date").alias("term_date"),
        F.coalesce(strip_upper("t.termination_notice") == "OK", F.lit(False)).alias("term_notice_ok"),
    )


def join_facts(df: DataFrame, facts: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Left join one-row-per-key facts; never adds rows.

    On a salted roster (with ``SALT`` and the hot-key table) the facts are
    copied to every salt of their key and joined on (key, salt), keeping
    the roster's partitioning; otherwise they are joined on the key.
    """
    if hot is not None and SALT in df.columns:
        return df.join(with_salts(facts, hot), [EMP_KEY, SALT], "left")
    return df.join(facts, EMP_KEY, "left")


def flag_in(df: DataFrame, keys: DataFrame, flag: str, hot: DataFrame | None = None) -> DataFrame:
    """Left join a key set; missing keys give false.  Never adds rows."""
    return join_facts(df, keys, hot).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ---------------------------------------------------------------------------
# stages
# ---------------------------------------------------------------------------


def with_absences(df: DataFrame, vacations: DataFrame, leave: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Attach ``vacation_sum`` and ``on_leave``, which hold in every month."""
    df = join_facts(df, vacation_sums(vacations).drop("vacation_rows"), hot).withColumn(
        "vacation_sum", F.coalesce("vacation_sum", F.lit(0)).cast("bigint")
    )
    return flag_in(df, key_set(leave, "leave", "on_leave"), "on_leave", hot)


def payable_days(
    validated: DataFrame,
    working_days: DataFrame,
    vacations: DataFrame,
    leave: DataFrame,
    policy: BenefitPolicy = DEFAULT_BENEFIT_POLICY,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``days = max(d - vacation - (base if on leave else 0), 0)``.

    ``base`` is the union's working days (0 on a miss); ``d`` is base halved
    (floor) when the row has a termination date.  Vacation days come from
    the raw vacation sheet, so negative or large values count as typed.
    Adds ``base_days``, ``vacation_sum``, ``on_leave``, ``days``.
    """
    return with_days_to_pay(with_absences(with_base_days(validated, working_days), vacations, leave, hot), policy)


def with_days_to_pay(df: DataFrame, policy: BenefitPolicy = DEFAULT_BENEFIT_POLICY) -> DataFrame:
    """Add ``days`` to rows that have their working days and absences."""
    return df.withColumn("days", days_to_pay(F.col("vacation_sum") if policy.deduct_vacation else F.lit(0)))


def days_to_pay(vacation: Column) -> Column:
    """Payable days of a row with base_days, termination_date and on_leave, less its vacation days."""
    base = F.col("base_days")
    d = F.when(F.col("termination_date").isNotNull(), F.floor(base / 2)).otherwise(base)
    absence = F.when(F.col("on_leave"), base).otherwise(F.lit(0))
    return F.greatest(d - vacation - absence, F.lit(0)).cast("int")


def notified(in_scope: Column) -> Column:
    """Whether the termination rule applies: in scope, with a notice and a readable date."""
    return in_scope & F.coalesce(F.col("term_notice_ok"), F.lit(False)) & F.col("term_date").isNotNull()


def days_by_rule(days: Column, in_scope: Column, policy: BenefitPolicy) -> Column:
    """Days after the termination rule: none for an early notified termination, half for a late one."""
    half = F.floor(days / 2)
    if policy.halve_once:
        half = F.when(F.col("termination_date").isNotNull(), days).otherwise(half)
    early = F.dayofmonth("term_date") <= policy.cutoff_day
    return F.when(notified(in_scope), F.when(early, F.lit(0)).otherwise(half)).otherwise(days).cast("int")


def with_termination_facts(df: DataFrame, terminations: DataFrame, scope: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Attach ``in_scope`` and the first termination row, which hold in every month."""
    scope_empty = ~scope.exists()
    df = flag_in(df, key_set(scope, "scope", "in_scope_list"), "in_scope_list", hot)
    df = df.withColumn("in_scope", F.col("in_scope_list") | scope_empty).drop("in_scope_list")
    return join_facts(df, first_terminations(terminations), hot)


def apply_termination_rule(
    df: DataFrame,
    terminations: DataFrame,
    scope: DataFrame,
    policy: BenefitPolicy = DEFAULT_BENEFIT_POLICY,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Notified-termination cutoff for in-scope employees.

    In scope: the employee is in the scope list, or the list has no rows at
    all.  With the first termination row's notice 'OK' and a readable date:
    day <= cutoff -> 0 days, later -> floor(days / 2).  Adds ``in_scope``,
    the first termination facts, ``days_before_rule`` and ``termination_reason``.
    """
    return with_days_by_rule(with_termination_facts(df, terminations, scope, hot), policy)


def with_days_by_rule(df: DataFrame, policy: BenefitPolicy = DEFAULT_BENEFIT_POLICY) -> DataFrame:
    """The termination rule on rows that have their days and termination facts."""
    days = F.col("days")
    applies = notified(F.col("in_scope"))
    early = applies & (F.dayofmonth("term_date") <= policy.cutoff_day)
    reason = (
        F.when(~F.col("in_scope"), F.lit("out_of_scope"))
        .when(F.col("term_row").isNull(), F.lit(None).cast("string"))
        .when(early, F.lit("cutoff_zero"))
        .when(applies, F.lit("cutoff_half"))
        .otherwise(F.lit("unchanged"))
    )
    return (
        df.withColumn("days_before_rule", days)
        .withColumn("termination_reason", reason)
        .withColumn("days", days_by_rule(F.col("days_before_rule"), F.col("in_scope"), policy))
    )


def price(df: DataFrame, prices: DataFrame, keep_display: bool = False) -> DataFrame:
    """Daily rate and reason from the pricing cascade; ``total = rate * days`` (exact).

    ``prices`` is the table of priced places.  ``keep_display`` leaves the
    report's own rate on the rows for ``daily_rate``, so that they are joined
    with their prices only once.
    """
    out = with_prices(df, prices, "resolved", "displayed").withColumns(
        {
            "rate": F.col("resolved.rate").cast(RATE_TYPE),
            "reason": F.col("resolved.reason"),
            "total": (F.col("resolved.rate") * F.col("days")).cast(RATE_TYPE),
        }
    ).drop("resolved")
    return out if keep_display else out.drop("displayed")


def daily_rate(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Report rate: ``total / days`` when there are days, else the report-stage fallback.

    Adds ``daily_rate``, ``method`` and replaces ``total`` (``rate * days``,
    which is 0, for rows without days).  For rows with days ``total / days``
    is exactly the row's rate, so the rate is used without dividing.  The
    report's rate may already be on the rows (see ``price``).
    """
    has_days = F.col("days") > 0
    joined = df if "displayed" in df.columns else with_prices(df, prices, "displayed")
    rate = F.when(has_days, F.col("rate")).otherwise(F.col("displayed.rate")).cast(RATE_TYPE)
    return joined.withColumns(
        {
            "daily_rate": rate,
            "method": F.when(has_days, F.lit("calc_from_total")).otherwise(F.col("displayed.reason")),
            "total": F.when(has_days, F.col("total")).otherwise(rate * F.col("days")).cast(RATE_TYPE),
        }
    ).drop("displayed")


def split_cost(df: DataFrame, employer_share: Decimal = Decimal("0.8")) -> DataFrame:
    """Round rate and total to cents, then split the rounded total employer/employee.

    The employer's share is rounded half-up and the employee bears the rest,
    so the two always add up to the total.
    """
    share = F.lit(employer_share).cast("decimal(10,6)")
    return (
        df.withColumn("daily_rate", round_cents("daily_rate"))
        .withColumn("total", round_cents("total"))
        .withColumn("employer_cost", round_cents(F.col("total") * share))
        .withColumn("employee_deduction", round_cents(F.col("total") - F.col("employer_cost")))
    )


# The fixed Portuguese remarks of the report, in output order.
NOTE_NO_UNION = "Sindicato não informado"
NOTE_NO_DAYS = "Sem dias úteis no período"
NOTE_NO_RATE = "Valor unitário do sindicato/estado não encontrado"
NOTE_FALLBACK_STATE = "Valor diário obtido por fallback (UF/Estado)"
NOTE_FALLBACK_SUBSTRING = "Valor diário obtido por fallback (substring)"
NOTE_FALLBACK = "Valor diário obtido por fallback"
NOTE_EARLY_TERMINATION = "Desligamento comunicado até dia 15"
NOTE_LATE_TERMINATION = "Desligamento após dia 15 (proporcional)"


def notes(cutoff_day: int = 15) -> Column:
    """Remarks of a report row, in fixed order without repeats, joined by ' | '."""
    union = ustrip("union_name")
    method = F.col("method")
    fallback = method.startswith("fallback_")
    notice_ok = F.coalesce(strip_upper("termination_notice") == "OK", F.lit(False))
    has_date = F.col("termination_date").isNotNull()
    items = [
        F.when(F.coalesce((union == "") | (F.lower(union) == "nan"), F.lit(False)), F.lit(NOTE_NO_UNION)),
        F.when(F.col("days") == 0, F.lit(NOTE_NO_DAYS)),
        F.when(method == "no_valor_found", F.lit(NOTE_NO_RATE)),
        F.when(
            fallback & (method.contains("estado_column") | method.contains("uf_in_sindicato")),
            F.lit(NOTE_FALLBACK_STATE),
        )
        .when(fallback & method.contains("substring"), F.lit(NOTE_FALLBACK_SUBSTRING))
        .when(fallback, F.lit(NOTE_FALLBACK)),
        F.when(notice_ok & has_date & (F.dayofmonth("termination_date") <= cutoff_day), F.lit(NOTE_EARLY_TERMINATION))
        .when(notice_ok & has_date, F.lit(NOTE_LATE_TERMINATION)),
    ]
    return F.concat_ws(" | ", F.array_distinct(F.filter(F.array(*items), lambda x: x.isNotNull())))


REPORT_TYPES = (
    "employee_id string, hire_date string, union_name string, period string, days int, "
    "daily_rate decimal(18,2), total decimal(18,2), employer_cost decimal(18,2), "
    "employee_deduction decimal(18,2), notes string"
)
REPORT_COLUMNS = (
    "employee_id",
    "hire_date",
    "union_name",
    "period",
    "days",
    "daily_rate",
    "total",
    "employer_cost",
    "employee_deduction",
    "notes",
)

# Export headers of the report, in column order.
REPORT_HEADERS = (
    "Matricula",
    "Admissão",
    "Sindicato do Colaborador",
    "Competência",
    "Dias",
    "VALOR DIÁRIO VR",
    "TOTAL",
    "Custo empresa",
    "Desconto profissional",
    "OBS GERAL",
)


def report_rows(df: DataFrame, period: str, policy: BenefitPolicy = DEFAULT_BENEFIT_POLICY) -> DataFrame:
    """Final ten report columns (plus the hidden key) from a daily-rate stage table."""
    split = split_cost(df.withColumn("notes", notes(policy.cutoff_day)), policy.employer_share)
    return split.select(
        EMP_KEY,
        SALT,
        "employee_id",
        format_report_date("hire_date").alias("hire_date"),
        ustrip("union_name").alias("union_name"),
        F.lit(period).alias("period"),
        "days",
        "daily_rate",
        "total",
        "employer_cost",
        "employee_deduction",
        "notes",
    )


# ---------------------------------------------------------------------------
# audit trail
# ---------------------------------------------------------------------------

_BREAKS = "[\\r\\n\\u000B\\u000C\\u0085\\u2028\\u2029]+"


def _one_line(c: Column) -> Column:
    return F.regexp_replace(c, _BREAKS, " ")


def _s(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def audit_trail(stages: DataFrame) -> DataFrame:
    """One row per roster row and stage explaining the values used.

    ``stages`` carries the columns of every stage (days, termination,
    pricing, report).  Stage 'termination' appears only for rows out of
    scope or with a termination record.
    """
    emp = _s("employee_id")
    days_msg = F.format_string(
        "Matrícula %s: sindicato='%s' dias_uteis_base=%s | férias=-%s | afastado=%s | desligamento=%s | dias=%s",
        emp, _s("union_name"), _s("base_days"), _s("vacation_sum"), _s("on_leave"),
        _s("termination_date"), _s("days_before_rule"),
    )
    term_msg = F.when(
        F.col("termination_reason") == "out_of_scope",
        F.format_string("Matrícula %s: fora da lista de aplicação da regra de desligamento; dias=%s", emp, _s("days")),
    ).otherwise(
        F.format_string(
            "Matrícula %s: comunicado='%s' data='%s' (%s) -> %s; dias %s -> %s",
            emp, _s("term_notice"), _s("term_date_text"), _s("term_date"), _s("termination_reason"),
            _s("days_before_rule"), _s("days"),
        )
    )
    price_msg = F.format_string(
        "Matrícula %s: sindicato='%s' valor_diario=%s motivo=%s dias=%s total=%s",
        emp, _s("union_name"), _s("rate"), _s("reason"), _s("days"), _s("priced_total"),
    )
    report_msg = F.format_string(
        "Matrícula %s: método=%s valor_diario=%s dias=%s total=%s empresa=%s profissional=%s",
        emp, _s("method"), _s("daily_rate_rounded"), _s("days"), _s("total_rounded"),
        _s("employer_cost"), _s("employee_deduction"),
    )

    def entry(stage: str, reason: Column, days: Column, msg: Column) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            reason.alias("reason"),
            days.cast("int").alias("days_after"),
            _one_line(msg).alias("message"),
        )

    entries = F.array(
        entry("days", F.lit("days"), F.col("days_before_rule"), days_msg),
        F.when(
            F.col("termination_reason").isNotNull(),
            entry("termination", F.col("termination_reason"), F.col("days"), term_msg),
        ),
        entry("pricing", F.col("reason"), F.col("days"), price_msg),
        entry("report", F.col("method"), F.col("days"), report_msg),
    )
    return stages.select(
        F.col("employee_id").alias("_eid"), F.inline(F.filter(entries, lambda e: e.isNotNull()))
    ).select(F.col("_eid").alias("employee_id"), "stage", "reason", "days_after", "message")


def coerce_measures(
    df: DataFrame, int_columns: tuple[str, ...] = ("days",), decimal_columns: tuple[str, ...] = ("total",)
) -> DataFrame:
    """Day counts and totals read back as text -> int (truncated) and decimal; bad or empty -> 0.

    Days parse as a decimal number first, so '10.0' gives 10 and '7.9' gives 7.
    """
    out = {}
    for c in int_columns:
        num = ustrip(c).try_cast("decimal(38,10)")
        out[c] = F.coalesce(num.try_cast("int"), F.lit(0)).cast("int")
    for c in decimal_columns:
        out[c] = F.coalesce(ustrip(c).try_cast(RATE_TYPE), F.lit(Decimal(0)).cast(RATE_TYPE))
    return df.withColumns(out)
