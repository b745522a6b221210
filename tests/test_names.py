"""Nearly identical names against a comparison of all pairs; the names are made up for the tests."""

import random
import re

from spendcast.operators.names import closest_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(3)
    known = ["rye roll", "baguette, 1kg", "", "a", "ab", "tea", "café", "\U0001f600 cake", "rye  roll"] + [
        "".join(rng.choice("ab c") for _ in range(rng.randint(0, 9))).strip() for _ in range(150)]
    wanted = ["rye \t roll", "aguette, 1kg", "cafe", "\U0001f601 cakes", "xyz", "b", "abcd"]
    for name in known[:90]:
        text = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", " ", "é"])
        wanted.append("".join(text))
    wanted = sorted(set(wanted))
    left = spark.createDataFrame([*enumerate(wanted), (-1, None)], "n int, item_name string")
    right = spark.createDataFrame([(k,) for k in [*known, None]], "item_name string")
    found = closest_names(left, right).collect()
    expected = set()
    for n, name in enumerate(wanted):
        near = {k: distance(*(re.sub(r"\s+", " ", x) for x in (name, k))) for k in set(known)}
        least = min(near.values())
        expected |= {(n, name, k, d) for k, d in near.items() if d == least <= 2}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
