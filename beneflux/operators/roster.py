"""Unified employee roster from the HR extracts.

The four extracts (active staff, vacations, terminations, hires) are merged
on a canonical employee number with full-outer semantics: an id with
a, b, c, d rows in the four sheets yields max(a,1)*max(b,1)*max(c,1)*max(d,1)
rows, and rows without an id never match anything.

Plan shape: instead of chaining full outer joins (each one loses the hash
partitioning, so every join re-shuffles the growing intermediate), the merge
builds a *key spine* (one aggregation over the keys of all four sheets,
which also counts each key's rows per sheet) and left-joins each sheet onto
it.  A left join keeps the spine's hash partitioning, so each sheet is
shuffled exactly once and the wide intermediate is never re-shuffled.

Hot keys: a key with more rows on one sheet than one task should handle is
split over several salts (``merge_extracts``), so even a key holding a
large share of an extract spreads its product over many tasks.  The roster
keeps ``EMP_KEY`` and ``SALT``; one-row-per-key tables joined to it later
(vacation sums, leave list, scope list, first termination) are copied to
each salt of their key (``with_salts``), so those joins stay co-partitioned
with the roster and a hot key stays split to the end.

Null ids get a unique, side-tagged sentinel key instead of null: they still
match nothing, but they spread across partitions rather than landing in the
single partition that hashes null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beneflux.functions.dates import repair_date
from beneflux.functions.text import canonical_id
from beneflux.sources.storage import saved

# Hidden join key carried through the benefit stages; dropped on output.
EMP_KEY = "_emp_key"

# Source headers of the HR workbooks and the roster column each one feeds.
HEADER_ALIASES: dict[str, str] = {
    "MATRICULA": "employee_id",
    "Matricula": "employee_id",
    "Admissão": "hire_date",
    "ADMISSÃO": "hire_date",
    "Cargo": "job_title",
    "TITULO DO CARGO": "job_title",
    "DESC. SITUACAO": "status",
    "DIAS DE FÉRIAS": "vacation_days",
    "Dias de férias": "vacation_days",
    "Sindicato": "union_name",
    "DATA DEMISSÃO": "termination_date",
    "COMUNICADO DE DESLIGAMENTO": "termination_notice",
    "Comunicado de desligamento": "termination_notice",
}

# The eight fixed roster columns, in order.
ROSTER_COLUMNS = (
    "employee_id",
    "hire_date",
    "job_title",
    "status",
    "vacation_days",
    "union_name",
    "termination_date",
    "termination_notice",
)

# The unified roster: the eight columns plus the active sheet's place columns.
UNIFIED_ORDER = (
    "employee_id",
    "hire_date",
    "job_title",
    "status",
    "vacation_days",
    "union_name",
    "termination_date",
    "termination_notice",
    "uf",
    "state",
    "city",
)


def extract_places(headers: list[str], aliases: dict[str, str], keep: tuple[str, ...] = ()) -> dict[str, int]:
    """Place of each roster column among raw headers; of repeated names the leftmost counts."""
    chosen: dict[str, int] = {}
    for i, raw in enumerate(headers):
        name = raw.strip()
        target = None if name.startswith("Unnamed") else aliases.get(name, name if name in keep else None)
        if target is not None:
            chosen.setdefault(target, i)
    return chosen


def conform_extract(
    df: DataFrame,
    aliases: dict[str, str] | None = None,
    keep: tuple[str, ...] = ("src_file", "src_row"),
) -> DataFrame:
    """Rename raw workbook headers to roster names through the alias map.

    Headers are trimmed, then mapped case-sensitively; 'Unnamed*' and
    unmapped columns are dropped (except ``keep``); of repeated names the
    leftmost wins.  Works by position, so duplicate source headers are fine.
    Resolves on the schema alone: no job runs.
    """
    chosen = extract_places(df.columns, HEADER_ALIASES if aliases is None else aliases, keep)
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(t) for t, i in chosen.items()])


def _pick(headers: list[str], candidates: set[str], rightmost: bool) -> int | None:
    """Place of the leftmost or rightmost header among the candidates."""
    hits = [i for i, h in enumerate(headers) if h in candidates]
    return (hits[-1] if rightmost else hits[0]) if hits else None


def dimension_places(
    headers: list[str],
    sheet: str,
    key_candidates: tuple[str, ...],
    value_candidates: tuple[str, ...],
    rightmost: bool = False,
    squash_value_header=None,
) -> tuple[int, int]:
    """Places of a lookup sheet's key and value column; ``ValueError`` if one is missing."""
    known = [h.strip().upper() for h in headers]
    key = _pick(known, set(key_candidates), rightmost)
    value = _pick([squash_value_header(h) for h in headers] if squash_value_header else known, set(value_candidates), rightmost)
    if key is None:
        raise ValueError(f"sheet '{sheet}': no key column among {list(key_candidates)}")
    if value is None:
        raise ValueError(f"sheet '{sheet}': no value column among {list(value_candidates)}")
    return key, value


def conform_dimension(
    df: DataFrame,
    sheet: str,
    key_candidates: tuple[str, ...],
    value_candidates: tuple[str, ...],
    key_name: str,
    value_name: str,
    rightmost: bool = False,
    keep: tuple[str, ...] = ("src_row",),
    squash_value_header=None,
) -> DataFrame:
    """Pick a lookup sheet's key and value columns by header synonyms.

    Headers are compared trimmed and upper-cased.  Raises ``ValueError``
    naming the sheet when either column is missing, before any job runs.
    """
    headers = df.columns
    key, value = dimension_places(headers, sheet, key_candidates, value_candidates, rightmost, squash_value_header)
    positional = df.toDF(*[f"_c{i}" for i in range(len(headers))])
    out = [F.col(f"_c{key}").alias(key_name), F.col(f"_c{value}").alias(value_name)]
    out += [F.col(f"_c{headers.index(k)}").alias(k) for k in keep if k in headers]
    return positional.select(*out)


# Header synonyms of the two lookup sheets.
RATE_KEY_HEADERS = ("SINDICATO", "SINDICADO", "ESTADO")
RATE_VALUE_HEADERS = ("VALOR", "VALOR VR", "VALORVR")
DAYS_KEY_HEADERS = ("SINDICATO", "SINDICADO")
DAYS_VALUE_HEADERS = ("DIASUTEIS", "DIASÚTEIS")


def squash_header(header: str) -> str:
    """Upper-cased without spaces."""
    return header.upper().replace(" ", "").strip()


def conform_rate_sheet(df: DataFrame) -> DataFrame:
    """Rate sheet -> (rate_key, rate_text, src_row); leftmost synonym wins."""
    return conform_dimension(df, "rates", RATE_KEY_HEADERS, RATE_VALUE_HEADERS, "rate_key", "rate_text")


def conform_days_sheet(df: DataFrame) -> DataFrame:
    """Working-days sheet -> (union_name, base_days, src_row); rightmost synonym wins."""
    return conform_dimension(
        df,
        "working days",
        DAYS_KEY_HEADERS,
        DAYS_VALUE_HEADERS,
        "union_name",
        "base_days",
        rightmost=True,
        squash_value_header=squash_header,
    )


def project_roster(df: DataFrame, columns: tuple[str, ...] = ROSTER_COLUMNS) -> DataFrame:
    """Keep the fixed roster columns in order; a missing one raises ``ValueError``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"roster column missing: {missing[0]}")
    return df.select(*columns)


# ---------------------------------------------------------------------------
# merge
# ---------------------------------------------------------------------------


def employee_key(id_col: Column | str, side: str, file_col: str = "src_file", row_col: str = "src_row") -> Column:
    """Join key: '1' + canonical id; a null id gets a unique key that matches nothing.

    The one-character prefix keeps the two kinds apart, so a real id can
    never equal a sentinel.
    """
    cid = canonical_id(id_col)
    sentinel = F.concat_ws("\u0000", F.lit("0" + side), F.col(file_col), F.col(row_col).cast("string"))
    return F.when(cid.isNotNull(), F.concat(F.lit("1"), cid)).otherwise(sentinel)


def id_of_key(key: Column | str = EMP_KEY) -> Column:
    """Canonical employee id back from a key (null for sentinel keys)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.startswith("1"), F.substring(k, 2, 1 << 30))


def keyed(df: DataFrame, side: str, id_col: str = "employee_id") -> DataFrame:
    """Add the employee key of one sheet."""
    return df.withColumn(EMP_KEY, employee_key(id_col, side))


# Rows of one employee key on one sheet that a single task handles; a key
# with more rows is split over several salts so its product is built by
# several tasks in parallel.
HOT_KEY_ROWS = 100_000
SALT = "_emp_salt"


def key_spine(sides: list[tuple[str, DataFrame]], hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every key of the keyed sheets with its salt count and its largest sheet.

    One aggregation (partial counts before the shuffle) gives each key's row
    count per sheet; a key with more than ``hot_key_rows`` rows on a sheet
    gets ``ceil(max / hot_key_rows)`` salts, every other key one.
    Output: ``EMP_KEY, _split`` (index of the largest sheet), ``_salts``.
    """
    tagged = reduce(
        DataFrame.unionAll, [df.select(EMP_KEY, F.lit(i).alias("_side")) for i, (_, df) in enumerate(sides)]
    )
    n = len(sides)
    counts = tagged.groupBy(EMP_KEY).agg(*[F.count_if(F.col("_side") == i).alias(f"_n{i}") for i in range(n)])
    top = F.greatest(*[F.col(f"_n{i}") for i in range(n)])
    split_side = F.coalesce(*[F.when(F.col(f"_n{i}") == top, F.lit(i)) for i in range(n)])
    salts = F.when(top > hot_key_rows, F.ceil(top / F.lit(hot_key_rows))).otherwise(F.lit(1)).cast("int")
    return counts.select(EMP_KEY, split_side.alias("_split"), salts.alias("_salts"))


def hot_keys(spine: DataFrame) -> DataFrame:
    """Keys split over several salts, computed once and kept as a table of its own.

    There are at most (rows of the largest sheet / hot_key_rows) such keys,
    and usually none, so Spark broadcasts the table in the joins that use it.
    """
    return saved(spine.where(F.col("_salts") > 1).select(EMP_KEY, "_split", "_salts"), "hot-keys")


def with_salts(facts: DataFrame, hot: DataFrame) -> DataFrame:
    """Per-key facts copied to every salt of their key (one copy for ordinary keys).

    Lets one-row-per-key tables join the salted roster on (key, salt), so
    the roster keeps its partitioning and a hot key stays split.
    """
    salts = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)
    return facts.join(hot.select(EMP_KEY, "_salts"), EMP_KEY, "left").select(
        *facts.columns, F.explode(salts).alias(SALT)
    )


def merge_extracts(
    sides: list[tuple[str, DataFrame]],
    hot_key_rows: int = HOT_KEY_ROWS,
    spine: DataFrame | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Full-outer merge of several keyed sheets on ``EMP_KEY``, duplicates multiplying.

    ``sides`` is ``[(name, df), ...]`` where each df already has ``EMP_KEY``
    and side-prefixed payload columns.  Output: ``EMP_KEY``, ``SALT`` and
    every payload column; sheets lacking the key contribute one all-null row.

    Each key's rows on its largest sheet are spread over its salts by a row
    hash, its rows on the other sheets are copied to every salt, and the
    sheets are left-joined onto the spine on (key, salt).  Each salt holds
    one slice of the key's product, so the union over salts is exactly the
    product, built by several tasks when the key is hot.
    """
    names = [name for name, _ in sides]
    spine = key_spine(sides, hot_key_rows) if spine is None else spine
    hot = hot_keys(spine) if hot is None else hot
    out = spine.select(EMP_KEY, "_split", "_salts", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias(SALT))
    for i, (_, df) in enumerate(sides):
        payload = [c for c in df.columns if c != EMP_KEY]
        salt = (
            F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
            .when(
                F.col("_split") == i,
                F.array(F.pmod(F.xxhash64(*payload), F.col("_salts").cast("long")).cast("int")),
            )
            .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        salted = df.join(hot, EMP_KEY, "left").select(
            EMP_KEY, *payload, F.lit(True).alias(f"_p{i}"), F.explode(salt).alias(SALT)
        )
        out = out.join(salted, [EMP_KEY, SALT], "left")
    # A hot key always has rows on its largest sheet; a salt that received
    # none of them would only add a padded row, so it is dropped.
    split_present = F.coalesce(*[F.when(F.col("_split") == i, F.col(f"_p{i}")) for i in range(len(names))])
    keep = (F.col("_salts") == 1) | F.coalesce(split_present, F.lit(False))
    return out.where(keep).drop("_split", "_salts", *[f"_p{i}" for i in range(len(names))])


SIDE_PREFIX = {"active": "a_", "vacations": "v_", "terminations": "t_", "hires": "h_"}


def _side(df: DataFrame, side: str, payload: tuple[str, ...]) -> DataFrame:
    p = SIDE_PREFIX[side]
    return keyed(df, side).select(
        EMP_KEY,
        *[F.col(c).alias(p + c) for c in payload],
        F.col("src_file").alias(p + "src_file"),
        F.col("src_row").alias(p + "src_row"),
    )


def extract_sides(
    active: DataFrame, vacations: DataFrame, terminations: DataFrame, hires: DataFrame
) -> list[tuple[str, DataFrame]]:
    """The four HR sheets keyed, with side-prefixed payload columns (a_, v_, t_, h_)."""
    return [
        ("active", _side(active, "active", ("job_title", "status", "union_name", "uf", "state", "city"))),
        ("vacations", _side(vacations, "vacations", ("status", "vacation_days"))),
        ("terminations", _side(terminations, "terminations", ("termination_date", "termination_notice"))),
        ("hires", _side(hires, "hires", ("hire_date", "job_title"))),
    ]


def merged_extracts(
    active: DataFrame,
    vacations: DataFrame,
    terminations: DataFrame,
    hires: DataFrame,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """The four HR sheets merged on canonical id (side-prefixed columns a_, v_, t_, h_)."""
    return merge_extracts(extract_sides(active, vacations, terminations, hires), hot_key_rows)


def merge_lineage(merged: DataFrame) -> DataFrame:
    """Per merged row: canonical id and the (file, row) of the source row on each side."""
    return merged.select(
        id_of_key().alias("employee_id"),
        F.col("a_src_file").alias("active_file"),
        F.col("a_src_row").alias("active_row"),
        F.col("v_src_file").alias("vacation_file"),
        F.col("v_src_row").alias("vacation_row"),
        F.col("t_src_file").alias("termination_file"),
        F.col("t_src_row").alias("termination_row"),
        F.col("h_src_file").alias("hire_file"),
        F.col("h_src_row").alias("hire_row"),
    )


def first_of(*pairs: tuple[str, str]) -> tuple[Column, Column]:
    """First non-null value in priority order, and the name of the sheet that supplied it."""
    value = F.coalesce(*[F.col(c) for c, _ in pairs])
    source = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(name)) for c, name in pairs])
    return value, source


def coalesce_by_priority(merged: DataFrame) -> DataFrame:
    """Shared fields after the merge, first non-null in sheet order, with the supplier."""
    job, job_from = first_of(("a_job_title", "active"), ("h_job_title", "hires"))
    status, status_from = first_of(("a_status", "active"), ("v_status", "vacations"))
    return merged.select(
        id_of_key().alias("employee_id"),
        F.col("a_src_row").alias("active_row"),
        F.col("v_src_row").alias("vacation_row"),
        F.col("t_src_row").alias("termination_row"),
        F.col("h_src_row").alias("hire_row"),
        F.col("a_src_file").alias("active_file"),
        F.col("v_src_file").alias("vacation_file"),
        F.col("t_src_file").alias("termination_file"),
        F.col("h_src_file").alias("hire_file"),
        job.alias("job_title"),
        job_from.alias("job_title_from"),
        status.alias("status"),
        status_from.alias("status_from"),
    )


def build_roster(
    active: DataFrame,
    vacations: DataFrame,
    terminations: DataFrame,
    hires: DataFrame,
    hot_key_rows: int = HOT_KEY_ROWS,
    spine: DataFrame | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Unified roster; keeps ``EMP_KEY`` and ``SALT`` for the per-employee joins downstream.

    Shared fields are coalesced by sheet priority; hire dates are parsed;
    text is kept exactly as read.
    """
    m = merge_extracts(extract_sides(active, vacations, terminations, hires), hot_key_rows, spine, hot)
    return m.select(
        EMP_KEY,
        SALT,
        id_of_key().alias("employee_id"),
        repair_date("h_hire_date").alias("hire_date"),
        F.coalesce("a_job_title", "h_job_title").alias("job_title"),
        F.coalesce("a_status", "v_status").alias("status"),
        F.col("v_vacation_days").alias("vacation_days"),
        F.col("a_union_name").alias("union_name"),
        F.col("t_termination_date").alias("termination_date"),
        F.col("t_termination_notice").alias("termination_notice"),
        F.col("a_uf").alias("uf"),
        F.col("a_state").alias("state"),
        F.col("a_city").alias("city"),
    )


def public(df: DataFrame) -> DataFrame:
    """Drop hidden helper columns before handing a table to a user."""
    return df.drop(EMP_KEY, SALT)
