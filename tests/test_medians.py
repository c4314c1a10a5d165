"""Rolling medians against a plain look at every earlier row."""

import random
from statistics import median

from kontor.operators.medians import preceding_medians


def test_medians_equal_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("aab"), rng.randint(-50, 900), float(rng.randint(1, 9)), None) for i in range(400)]
    odd = [(900, None, 5, 1.0, None), (901, "a", None, 1.0, None), (902, "a", 5, None, None)]
    made = spark.createDataFrame(rows + odd + rows[:1], "id long, pair string, at long, price double, note string")
    rows.append(rows[0])
    got = preceding_medians(made, "pair", "at", "price", 60)
    assert got.columns == [*made.columns, "median", "n_before"]
    want = []
    for i, pair, at, price, _ in rows:
        before = [p for _, k, t, p, _ in rows if k == pair and at - 60 <= t < at]
        want.append((i, median(before) if before else None, len(before)))
    assert sorted((r.id, r["median"], r.n_before) for r in got.collect()) == sorted(want)
    assert preceding_medians(made.limit(0), "pair", "at", "price", 60).count() == 0
