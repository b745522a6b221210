import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.operators.repair import repair_panel, repair_vector


def brute_force(v, mode="farthest"):
    """Direct restatement of the repair rule, one element at a time."""
    n, out = len(v), list(v)
    for i, x in enumerate(v):
        if x >= 0:
            continue
        reach = min(i, n - 1 - i)
        left = [d for d in range(1, reach + 1) if v[i - d] >= 0]
        right = [d for d in range(1, reach + 1) if v[i + d] >= 0]
        if not left or not right:
            continue
        j = max(left[0], right[0])
        if mode == "farthest":
            da = max(d for d in left if d <= j)
            db = max(d for d in right if d <= j)
        else:
            da, db = left[0], right[0]
        wa, wb = 1 / (da + 1), 1 / (db + 1)
        out[i] = (v[i - da] * wa + v[i + db] * wb) / (wa + wb)
    return out


def repaired(spark, vectors, mode="farthest"):
    rows = [(k, p, float(x)) for k, v in enumerate(vectors) for p, x in enumerate(v)]
    panel = spark.createDataFrame(rows, "k int, p int, v double")
    out = repair_panel(panel, ["k"], ["p"], "v", mode).collect()
    got = [[None] * len(v) for v in vectors]
    for r in out:
        assert r.position == r.p
        got[r.k][r.p] = r.repaired
    return got


def close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def test_hand_worked_vectors(spark):
    got = repaired(spark, [[10, 20, -1, -2, 40, 50], [-1, 5, -2, 7, -3], [5, -1, -2, -3, 9]])
    assert close(got[0], [10, 20, 25, 35, 40, 50])
    assert close(got[1], [-1, 5, 6, 7, -3])
    assert close(got[2], [5, -1, 7, -3, 9])
    nearest = repaired(spark, [[10, 20, -1, -2, 40, 50]], "nearest")
    assert close(nearest[0], [10, 20, 28, 32, 40, 50])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(-5, 5).map(float), min_size=0, max_size=14),
                min_size=1, max_size=8))
def test_matches_brute_force_and_keeps_non_negatives(spark, vectors):
    for mode in ("farthest", "nearest"):
        got = repaired(spark, vectors, mode)
        for v, r in zip(vectors, got):
            assert close(r, brute_force(v, mode))
            assert all(x == y for x, y in zip(v, r) if x >= 0)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-5, 5).map(float), min_size=0, max_size=14))
def test_one_vector_matches_brute_force(v):
    assert close(repair_vector(np.array(v, dtype=float)), brute_force(v))
