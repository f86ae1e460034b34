"""Personal data against plain patterns, on made-up texts."""

import re

import numpy as np
from pyspark.sql import functions as F

from rinkcast.llm.personal import KINDS, find_personal_data, listed_spans, personal_spans


def by_patterns(text):
    """The first four kinds, by patterns alone."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(n) <= 255 for n in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in reversed(re.sub("[ -]", "", m[0]))]
        total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted(found)


def test_common_kinds_match_patterns():
    rng = np.random.default_rng(6)
    seen = set()
    for letters in ("a@.-+1 ", "0123456789 -", "12.", "+12 ().-3", "ab@.c+%é1🙂 "):
        for _ in range(3000):
            text = "".join(rng.choice(list(letters), rng.integers(40)))
            expected = by_patterns(text)
            assert [s for s in personal_spans(text) if s[0] < 4] == expected, text
            seen |= {kind for kind, *_ in expected}
    assert seen == {0, 1, 2, 3}


def test_accounts_and_logins():
    # Made-up credentials and account numbers.
    text = ("🙂 Account no.: DE89 3704 0044 0532 0130 00 TODAY, SSN: 123-45-6789, customer service: always, "
            "member 12345678, https://ann:pw@host.example/x and https://host.example/a@b")
    assert [(KINDS[k], text[a:b]) for k, a, b in personal_spans(text) if k > 3] == [
        ("login", "ann:pw"), ("account", "DE89 3704 0044 0532 0130 00"), ("account", "123-45-6789")]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a@b.cd", "x"), (1, "é a@b.cd", "x"), (1, "é a@b.cd", "x"),
            (5, "1" * 2_000_000 + " " + "a" * 1_000_000 + "@b.cd", "x")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    out = [tuple(r) for r in found.select("doc_id", listed_spans(F.col("spans"))).collect()]
    assert out == [(1, ""), (2, ""), (None, "email:0:6"), (1, "email:2:8"), (1, "email:2:8"), (5, "email:2000001:3000006")]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
