"""Spelling variants against a version that compares all words."""

from collections import Counter

import numpy as np

from rinkcast.llm import spelling
from rinkcast.llm.spelling import spelling_variants, text_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def occurrences(seed=4):
    """Made-up words over few letters, so that many are near, with very unequal counts."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abÿ"), rng.integers(4, 9))) for _ in range(250)]
    return [w for w in words for _ in range(int(2 ** rng.uniform(0, 9)))] + [None, "", "a" * 3000, *["a" * 3001] * 6, *["a" * 3000] * 2]


def found(spark, words):
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return {tuple(r) for r in spelling_variants(table).collect()}


def test_variants_match_brute_force(spark):
    words = occurrences()
    assert found(spark, words) == expected(words)


def test_crowded_halves_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP_WORDS", 3)
    monkeypatch.setattr(spelling, "INDEX_WORDS", 40)
    words = occurrences(5)
    assert found(spark, words) == expected(words)


def test_words_of_texts(spark):
    rows = [(1, "Éa ÉA x9y_Z", 0), (2, None, 0), (3, "", 0), (1, "Éa", 0)]
    out = text_words(spark.createDataFrame(rows, "doc_id long, text string, word int")).collect()
    assert sorted((r["doc_id"], r["word"]) for r in out) == [(1, "x"), (1, "y"), (1, "z"), (1, "Éa"), (1, "Éa"), (1, "Éa")]


def test_no_words(spark):
    assert found(spark, [None]) == set()
