"""Daily voucher rate lookup: dimension building and the pricing cascades.

The rate sheet names states, state codes and unions.  ``build_rate_dimension``
turns it into a ``(kind, lookup_key, rate, position)`` table.  A rate depends
only on a person's place: union name, state name and state code.  There are
few distinct places, however many people, so ``price_places`` looks up each of
them once, by joins with the dimension, and ``with_prices`` joins the result to
the people.  Spark broadcasts the priced places if they are small enough and
shuffles both sides otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beneflux.functions.money import RATE_TYPE, clean_money, repair_scale
from beneflux.functions.states import NAME_TO_CODE, state_name_of, state_tokens
from beneflux.functions.text import normalize_key, strip_upper
from beneflux.sources.storage import saved


def rate_values(rates: DataFrame, lo: int = 10, hi: int = 100) -> DataFrame:
    """Rows of the rate sheet with a usable key: raw key, norm key and parsed value."""
    raw_key = strip_upper("rate_key")
    return (
        rates.where(raw_key.isNotNull() & (raw_key != ""))
        .select(
            raw_key.alias("raw_key"),
            normalize_key(raw_key).alias("norm_key"),
            repair_scale(clean_money("rate_text"), lo, hi).alias("rate"),
            F.col("src_row"),
        )
    )


def build_rate_dimension(rates: DataFrame, lo: int = 10, hi: int = 100) -> DataFrame:
    """Rate lookup under raw and normalized keys, with state codes aliasing state names.

    Within a kind a later sheet row overwrites the value while the key keeps
    its first position.  Each normalized key that is a state name gives its
    state code the same value in both kinds, overriding an explicit code
    row; codes new to a kind are appended after the sheet keys in the order
    of their names.  Output: ``kind, lookup_key, rate, position`` (1-based).
    """
    vals = rate_values(rates, lo, hi)
    per_kind = []
    for kind, key in (("raw", "raw_key"), ("norm", "norm_key")):
        per_kind.append(
            vals.groupBy(F.col(key).alias("lookup_key"))
            .agg(
                F.max_by("rate", "src_row").alias("rate"),
                F.min("src_row").alias("first_row"),
            )
            .withColumn("kind", F.lit(kind))
        )
    sheet = per_kind[0].unionByName(per_kind[1])

    names = F.create_map(*[x for code, name in NAME_TO_CODE.items() for x in (F.lit(code), F.lit(name))])
    aliases = (
        per_kind[1]
        .select(
            F.try_element_at(names, F.col("lookup_key")).alias("code"),
            F.col("rate").alias("alias_rate"),
            F.col("first_row").alias("alias_order"),
        )
        .where(F.col("code").isNotNull())
    )
    alias_rows = aliases.select("*", F.explode(F.array(F.lit("raw"), F.lit("norm"))).alias("kind"))
    merged = sheet.join(
        alias_rows.withColumnRenamed("code", "lookup_key"), ["kind", "lookup_key"], "full"
    ).select(
        "kind",
        "lookup_key",
        F.coalesce("alias_rate", "rate").cast(RATE_TYPE).alias("rate"),
        # sheet keys first, by first appearance; new aliases after, by name order
        F.when(F.col("first_row").isNotNull(), F.struct(F.lit(0).alias("g"), F.col("first_row").alias("o")))
        .otherwise(F.struct(F.lit(1).alias("g"), F.col("alias_order").alias("o")))
        .alias("order"),
    )
    w = Window.partitionBy("kind").orderBy("order")
    return merged.select("kind", "lookup_key", "rate", F.row_number().over(w).cast("int").alias("position"))


# What the rate of a person depends on.
PLACE = ("union_name", "state", "uf")

# The ways to find a rate, in the order in which the cascades try them.
TIERS = ("union_raw", "union_norm", "by_state", "by_token", "by_substring")


def _candidates() -> Column:
    """Every key that a place can be looked up by, except parts of its union name: (tier, kind, key, label)."""

    def candidate(tier: str, kind: str, key: Column, label: Column) -> Column:
        return F.struct(F.lit(tier).alias("tier"), F.lit(kind).alias("kind"), key.alias("key"), label.alias("label"))

    def both(tier: str, key: Column, label: Column) -> list[Column]:
        return [candidate(tier, kind, key, label) for kind in ("raw", "norm")]

    union = F.col("_union")
    none = F.lit(None).cast("string")
    fixed = [candidate("union_raw", "raw", union, none), candidate("union_norm", "norm", F.when(union.isNotNull(), F.col("_union_norm")), none)]
    for label, column in (("ESTADO", "state"), ("UF", "uf")):
        raw = strip_upper(column)
        for key in (raw, F.when(F.col(column).isNotNull(), normalize_key(column)), state_name_of(raw)):
            fixed += both("by_state", key, F.lit(label))
    of_token = lambda t: F.array(*both("by_token", t, t), *both("by_token", state_name_of(t), t))
    tokens = F.when(F.col("_union_norm") != "", state_tokens("union_name")).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(*fixed), F.flatten(F.transform(tokens, of_token)))


def keys_within(names: DataFrame, name: str, keys: DataFrame, whole_word: bool = False) -> DataFrame:
    """For each distinct name the first key, by position, that stands anywhere inside it.

    ``keys`` has lookup_key, rate and position.  The parts of a name that are
    as long as some key are joined with the keys, so the work for a name
    depends on its length and not on the number of keys.  With ``whole_word``
    a key matches only where no letter or digit touches it.  Returns ``name``
    and ``found`` (position, key, rate); names without a key are left out.
    """
    keys = keys.where("lookup_key <> ''").withColumn("_part", F.col("lookup_key"))
    lengths = [r[0] for r in keys.select(F.length("_part")).distinct().collect()]  # no more than the longest key has characters
    text = F.col(name)
    touches = lambda at: (at > 0) & F.substring(text, at, F.lit(1)).rlike("[\\p{L}\\p{N}]")

    def of_length(n: Column) -> Column:
        last = F.length(text) - n + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        if whole_word:
            starts = F.filter(starts, lambda at: ~touches(at - 1) & ~touches(at + n))
        return F.transform(starts, lambda at: F.substring(text, at, n))

    parts = F.flatten(F.transform(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), of_length))
    exploded = names.select(name).where(F.col(name) != "").distinct().select(name, F.explode(F.array_distinct(parts)).alias("_part"))
    hits = exploded.join(keys, "_part")
    return hits.groupBy(name).agg(F.min(F.struct("position", F.col("lookup_key").alias("key"), "rate")).alias("found"))


def _hit(tier: str, prefix: str) -> Column:
    """Rate and reason of a tier's hit, or null."""
    found = F.col(tier)
    if tier == "by_substring":
        reason = F.concat(F.lit(f"{prefix}:"), found["key"])
    elif tier.startswith("union"):
        reason = F.lit(prefix)
    else:
        reason = F.concat(F.lit(prefix), F.when(found["kind"] == "norm", F.lit("_norm:")).otherwise(F.lit(":")), found["label"])
    return F.when(found.isNotNull(), F.struct(found["rate"].alias("rate"), reason.alias("reason")))


def price_places(places: DataFrame, rates: DataFrame, lo: int = 10, hi: int = 100, whole_word: bool = False) -> DataFrame:
    """A table with one row for each distinct place (union_name, state, uf) and its rates.

    ``union_raw`` to ``by_substring`` hold what each tier finds, or null.
    ``resolved`` is the pricing cascade (exact union, state columns, state
    codes in the union name, keys inside the union name, else 0) and
    ``displayed`` the report's, which also tries the exact normalized union;
    both have a rate and a reason.  The table is written to shared storage, so
    that its size is known when it is joined.
    """
    dimension = saved(build_rate_dimension(rates, lo, hi), "rates").where(F.col("rate").isNotNull())
    union = strip_upper("union_name")
    keyed = places.select(*PLACE).distinct().withColumns({"_union": F.when(union != "", union), "_union_norm": normalize_key("union_name")})
    looked_up = keyed.select(*PLACE, "_union_norm", F.posexplode(_candidates()).alias("at", "c")).select("*", "c.*").join(
        dimension.select("kind", F.col("lookup_key").alias("key"), "rate"), ["kind", "key"], "left"
    )
    hit = F.when(F.col("rate").isNotNull(), F.struct("at", "rate", "kind", "label"))
    tiers = looked_up.groupBy(*PLACE, "_union_norm").agg(*[F.min(F.when(F.col("tier") == t, hit)).alias(t) for t in TIERS[:-1]])
    within = keys_within(keyed, "_union_norm", dimension.where("kind = 'norm'"), whole_word).withColumnRenamed("found", "by_substring")
    found = tiers.join(within, "_union_norm", "left")

    def cascade(prefixes: dict[str, str], missing: str) -> Column:
        none = F.struct(F.lit(Decimal(0)).cast(RATE_TYPE).alias("rate"), F.lit(missing).alias("reason"))
        return F.coalesce(*[_hit(tier, prefix) for tier, prefix in prefixes.items()], none)

    priced = found.select(*PLACE, *TIERS).withColumns({
        "resolved": cascade(RESOLVED, "no_match"),
        "displayed": cascade(DISPLAYED, "no_valor_found"),
    })
    return saved(priced, "priced-places")


# Reasons that each tier gives, in the order of the cascades.
RESOLVED = {
    "union_raw": "match_exact_sindicato",
    "by_state": "match_estado_column",
    "by_token": "match_uf_in_sindicato",
    "by_substring": "match_substring_norm",
}
DISPLAYED = {
    "union_raw": "fallback_by_sindicato_raw",
    "union_norm": "fallback_by_sindicato_norm",
    "by_state": "fallback_estado_column",
    "by_token": "fallback_uf_in_sindicato",
    "by_substring": "fallback_substring_norm",
}


def tier_hit(tier: str) -> Column:
    """Rate and reason that one tier of the pricing cascade gives, or null; for rows joined with their prices."""
    return _hit(tier, RESOLVED[tier])


def with_prices(df: DataFrame, prices: DataFrame, *columns: str) -> DataFrame:
    """All rows with the named columns of their place in ``prices``; never adds or drops rows."""
    small = prices.select(*[F.col(c).alias(f"_place_{c}") for c in PLACE], *columns)
    same = [df[c].eqNullSafe(small[f"_place_{c}"]) for c in PLACE]
    return df.join(small, same, "left").drop(*[f"_place_{c}" for c in PLACE])
