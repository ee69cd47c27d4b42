import re
from collections import Counter

import pytest

from beneflux.llm.rules import FORM_RULES, best_order, ordered_rules, rule_measures, with_verdict

CLEAN = (
    "The river runs past the old mill, and on its banks stand willows that children climb in summer. When autumn comes, "
    "farmers bring their grain across a narrow bridge, pay the miller with apples or cheese, and stay for a glass of cider "
    "while the wheel turns. Nobody remembers who built it, though a stone above the door bears two letters and a date."
)
TEXTS = [
    None, "", " \t\n", "one", "a b c", "a b c a b c", "x x x x", "é é é é é", "a b\nc a\tb  c", "#tag * 5% <b>|&$", "same line\nsame line\n\n\nsame line\n ",
    "A b c d a b c d b c d " * 30, "\n".join(f"line {i % 7}" for i in range(40)), " ".join(str(i) for i in range(400)),
    CLEAN,
]


def measures_by_definition(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_their_definition(spark):
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, words string, kept int")
    rows = rule_measures(docs).collect()
    assert len(rows) == len(TEXTS) * 2
    for r in rows:
        n, *rest = measures_by_definition((TEXTS + TEXTS)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest), r
        assert r.base_failed == (n < 50 or 100 * rest[-1] > 50 * n)
        assert not (r.kept and r.base_failed)
    assert {r.doc_id % len(TEXTS) for r in rows if r.kept} == {len(TEXTS) - 1}
    assert rule_measures(docs.limit(0)).count() == 0


def test_order_changes_no_verdict(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    assert {r.doc_id for r in with_verdict(docs).where("rejected_by IS NULL").collect()} == {len(TEXTS) - 1}
    assert set(ordered_rules(docs, "text", FORM_RULES)) == set(FORM_RULES)


def test_rules_that_reject_much_for_little_come_first():
    verdicts = {(True, True, False): 60, (False, True, False): 5, (False, False, True): 20, (False, False, False): 15}
    assert best_order([1.0, 1.0, 1.0], verdicts) == [1, 2, 0]  # the first rejects nothing that the second keeps
    assert best_order([1.0, 10.0, 1.0], verdicts) == [0, 2, 1]
    assert best_order([5.0, 2.0], {}) == [1, 0]


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, CLEAN)], "doc_id long, text string")
    plan = rule_measures(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_good_documents_stay_and_most_poor_ones_go(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    judged = rule_measures(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("NOT base_failed").collect()
    good, poor = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert all(good) and sum(poor) <= 0.2 * len(poor)
