"""Quality rules of thumb for texts, applied as a cascade that stops at the first rule that rejects.

How much a rule costs and which texts it rejects is measured on a sample.  The
cascade then starts with the rule that rejects most for its cost, goes on with
the one that rejects most of what is left for its cost, and so on.  So most
poor texts never meet the expensive rules.  The order changes only the work,
not the verdict.  Everything is a Spark expression; no text leaves the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.llm.tables import saved

SAMPLE = 2_000  # texts that costs and rejections are measured on, at most

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # percent of words in passages of three words that the text repeats

PLACE_BITS = 28  # a list of more words than that can number would not fit into a row

SPACE = "\\x20\\x09-\\x0D"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Words of a text, parted by ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def letters_of(text: Column) -> Column:
    """Number of characters that are not ASCII white space."""
    return F.length(F.translate(text, " \t\n\v\f\r", ""))


def signs_of(text: Column) -> Column:
    """Number of characters that are more common in markup and code than in prose."""
    return F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word in them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column) -> Column:
    """Number of words that belong to three words which stand in the list twice or more, the first time included.

    Each triple becomes one number: a part of its hash, then its place.  Once
    these are sorted, a triple without a neighbour of the same hash stands in
    the list once.  The few others are compared word by word.  The work grows
    with the length of a text, not with its square.
    """
    return _bound(words, _repeated)


def _repeated(words: Column) -> Column:
    at = lambda i: [F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)]
    code = lambda i: F.shiftleft(F.xxhash64(*at(i)), PLACE_BITS).bitwiseOR(i.cast("long"))
    codes = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), code))

    def suspects(codes: Column) -> Column:
        hash_ = lambda x: F.shiftright(x, PLACE_BITS)
        near = lambda x, j: (hash_(x) == hash_(F.get(codes, j + 1))) | (hash_(x) == hash_(F.get(codes, j - 1)))
        return F.transform(F.filter(codes, near), lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1).cast("int"))

    def covered(triples: Column) -> Column:
        same = lambda j, x: F.coalesce(F.get(triples, j)["t"] == x["t"], F.lit(False))
        twice = F.filter(triples, lambda x, j: same(j - 1, x) | same(j + 1, x))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    compared = lambda places: F.sort_array(F.transform(places, lambda i: F.struct(F.concat_ws(" ", *at(i)).alias("t"), i.alias("i"))))
    return F.when(F.size(words) < 4, 0).otherwise(_bound(_bound(_bound(codes, suspects), compared), covered))


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text, as a condition on the text and the list of its words; it must not be null."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _few_words(text: Column, words: Column) -> Column:
    return F.size(words) < MIN_WORDS


def _repeats(text: Column, words: Column) -> Column:
    return repeated_words(words) * 100 > F.size(words) * MAX_REPEATED_SHARE


def _word_length(text: Column, words: Column) -> Column:
    return ~letters_of(text).between(F.size(words) * 3, F.size(words) * 10)


def _signs(text: Column, words: Column) -> Column:
    return signs_of(text) * 10 > F.size(words)


def _capitals(text: Column, words: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")) * 10 > F.length(text) * 3


def _other_than_letters(text: Column, words: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^\\p{L}\\p{M}]+", "")) * 2 < F.length(text)


def _lines_again(text: Column, words: Column) -> Column:
    return repeated_lines(text) * 2 > F.size(F.split(text, "\n"))


def _cut_lines(text: Column, words: Column) -> Column:
    return F.regexp_count(text, F.lit("(\\.\\.\\.|…)[\\x20\\t]*(\\n|$)")) * 10 > F.size(F.split(text, "\n")) * 3


def _lists(text: Column, words: Column) -> Column:
    return F.regexp_count(text, F.lit("(^|\\n)[\\x20\\t]*[-*•]")) * 10 > F.size(F.split(text, "\n")) * 9


BASE_RULES = (Rule("few words", _few_words), Rule("repeated words", _repeats))
FORM_RULES = (
    Rule("word length", _word_length),
    Rule("signs", _signs),
    Rule("capitals", _capitals),
    Rule("few letters", _other_than_letters),
    Rule("repeated lines", _lines_again),
    Rule("cut lines", _cut_lines),
    Rule("only lists", _lists),
)


def best_order(costs: Sequence[float], rejected: Mapping[tuple[bool, ...], int]) -> list[int]:
    """Rules by what they reject for their cost, each counted only for texts that those before it keep.

    ``rejected`` has the number of texts for each combination of verdicts.
    """
    left, order, patterns = set(range(len(costs))), [], dict(rejected)
    while left:
        worth = {i: sum(n for p, n in patterns.items() if p[i]) / max(costs[i], 1e-9) for i in left}
        best = min(left, key=lambda i: (-worth[i], costs[i], i))
        order.append(best)
        left.remove(best)
        patterns = {p: n for p, n in patterns.items() if not p[best]}
    return order


def ordered_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + FORM_RULES) -> list[Rule]:
    """The rules in the order in which a cascade does the least work, measured on about SAMPLE texts."""
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    sample = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).sample(share, seed=1).repartition(1)
    sample = saved(sample.withColumn("words", words_of(F.col("text"))), "rule-sample")
    verdicts = [rule.rejects(F.col("text"), F.col("words")) for rule in rules]

    def seconds(verdict: Column) -> float:
        began = time.perf_counter()
        sample.agg(F.count_if(verdict)).collect()
        return time.perf_counter() - began

    idle = min(seconds(F.length("text") + F.size("words") < 0) for _ in range(2))
    costs = [max(min(seconds(v) for _ in range(2)) - idle, 1e-3) for v in verdicts]
    patterns = sample.groupBy(F.array(*verdicts).alias("p")).count().collect()  # at most one row for each combination
    return [rules[i] for i in best_order(costs, {tuple(r["p"]): r["count"] for r in patterns})]


def rejected_by(text: Column, words: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects a text, or null; later rules aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text, words), F.lit(rule.name)).otherwise(verdict)
    return verdict


def with_verdict(docs: DataFrame, text: str = "text", column: str = "rejected_by") -> DataFrame:
    """All rows with the name of a rule that rejects their text, or null for texts to keep.

    A null text counts as empty and is rejected for its few words.  Where
    several rules reject a text, the name is that of the first in the order
    measured.  A column of that name is replaced.
    """
    rules = ordered_rules(docs, text)
    rows = docs.withColumns({"_text": F.coalesce(F.col(f"`{text}`"), F.lit(""))}).withColumn("_words", words_of(F.col("_text")))
    return rows.withColumn(column, rejected_by(F.col("_text"), F.col("_words"), rules)).drop("_text", "_words")


def rule_measures(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text): its measures, whether the base rules reject it, and the verdict of all rules.

    The measures are wanted for every text.  The cascade of the other rules
    runs only for texts that pass the base rules.
    """
    rules = ordered_rules(docs, "text", FORM_RULES)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words_of(F.col("text")))
    measures = {
        "n_words": F.size("words"),
        "word_chars": letters_of(F.col("text")),
        "n_symbols": signs_of(F.col("text")),
        "n_dup_lines": repeated_lines(F.col("text")),
        "n_repeat_words": repeated_words(F.col("words")),
    }
    rows = rows.withColumns({name: value.cast("long") for name, value in measures.items()})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    kept = F.when(failed, F.lit(False)).otherwise(rejected_by(F.col("text"), F.col("words"), rules).isNull())
    return rows.select("doc_id", *measures, failed.alias("base_failed"), kept.alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts of the quality rules for all documents."""
    return rule_measures(spark.read.parquet(f"{folder}/documents.parquet"))
