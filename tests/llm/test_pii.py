import random
import re
import time

import pyarrow as pa

from beneflux.llm.pii import KINDS, find_private, passes_luhn, pattern_spans, train_field, without_private

# The plain patterns, without care for their speed.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]
            if good():
                yield kind, m.start(), m.end()


def test_spans_equal_those_of_the_plain_patterns():
    rnd = random.Random(1)
    # Made-up personal data, whole and in pieces.
    parts = ["a.b@c-d.org", "@", "@x", ".", "1.2.3.4", "10.20.300.4", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (234) 555-0100", "+", "7", "é", " ", " ", "a@b.c@d.e", "-", "\n"]
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 12)))
        assert pattern_spans(text) == list(plain_spans(text)), text


def test_long_texts_take_little_time():
    start = time.perf_counter()
    for unit in ("x", "1", "@", "x@", "1.", "+1", "+1 ", "a.b@c ", "1 "):
        pattern_spans(unit * (300_000 // len(unit)))
    assert time.perf_counter() - start < 20


def made_up_texts():
    rnd = random.Random(2)
    for i in range(400):
        number = f"({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}"
        words = ["word"] * 20 + [f"on {rnd.randint(1, 99)}", f"u{i}@mail.org", f"9.8.{i % 256}.7", f"+1 {number}"]
        rnd.shuffle(words)
        yield i, " ".join(words), 0


def test_repeated_data_is_found_and_clean_texts_stay(spark):
    docs = spark.createDataFrame([*made_up_texts(), (900, None, 0), (901, "", 0), (902, "year 1999, page 12", 0)], "doc_id long, text string, n_chars long")
    field = train_field(docs)
    (base, added), (clean, none), empty = find_private(field, pa.array(["é call +1 (234) 555-0100 now, or 1-234-555-0100", "12 of 34 in 1999", None]))
    assert base == [("phone", 7, 24)]
    assert all(kind in KINDS for kind, _, _ in added)
    assert (clean, none) == ([], []) and empty == ([], [])
    out = {r.doc_id: r for r in without_private(docs).collect()}
    assert out[900].text is None and out[901].text == "" and out[902].text == "year 1999, page 12"
    assert all("[EMAIL]" in out[i].text and "@" not in out[i].text and out[i].n_chars == len(out[i].text) for i in range(400))
    assert without_private(docs.limit(0)).count() == 0
