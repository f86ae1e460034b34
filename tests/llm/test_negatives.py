"""Hard negatives against a version that sorts every anchor's rows."""

import math

import numpy as np
import pytest

from rinkcast.llm import negatives
from rinkcast.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, anchor long"


def expected(rows, asked, positives=5, share=80):
    used = [(i, np.array([math.floor(256 * x) for x in v]), y) for i, v, y, *_ in rows
            if i is not None and y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in used:
        if anchor in asked:
            scored = sorted((-int(v @ vector), i, y) for i, v, y in used)
            for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
                fits = [(i, -n) for n, i, y in scored if y != label and share * -p <= 100 * -n <= 100 * -p]
                out |= {(anchor, positive, k, i, -p, n) for k, (i, n) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("blocks", [(16_384, 4_096), (7, 13)])
def test_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(negatives, "ROW_BLOCK", blocks[1])
    rng = np.random.default_rng(7)
    # Few distinct components make many ties; a third of the rows are copies of one vector.
    rows = [(i, [float(x) for x in rng.integers(-1, 3, 4) / 4] if i % 3 else [0.5, 0.25, 0.0, 0.5], int(rng.integers(3)), "x", 0)
            for i in range(400)]
    nan = float("nan")
    rows += [(1000, None, 1, "x", 0), (1001, [], 1, "x", 0), (1002, [nan, 0.5], 1, "x", 0), (1003, [None, 0.5], 1, "x", 0),
             (1004, [0.5, 0.5, 0.5, 0.5], None, "x", 0), (None, [0.5, 0.5, 0.5, 0.5], 1, "x", 0), (1005, [math.inf, 0.5], 1, "x", 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in hard_negatives(vectors, vectors.filter("vec_id % 10 = 0 or vec_id is null")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, set(range(0, 1010, 10)))


def test_short_and_repeated_and_missing_rows(spark):
    rows = [(0, [1.0, 1.0], 1, "x", 0), (0, [1.0, 1.0], 1, "x", 0), (1, [1.0], 1, "x", 0), (2, [0.9], 2, "x", 0), (2, [0.9], 2, "x", 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in hard_negatives(vectors, vectors.filter("vec_id = 0")).collect()]
    assert found == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
    assert hard_negatives(vectors.limit(0), vectors).count() == 0
