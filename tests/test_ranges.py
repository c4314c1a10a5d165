"""Range joins, as-of joins and page windows against plain loops over made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from kontor.operators.asof import latest_before
from kontor.operators.differences import changes
from kontor.operators.intervals import points_in_bins, points_in_windows
from kontor.operators.paging import page_windows


@pytest.mark.parametrize("crowded", [5, 100_000])
def test_points_in_windows_equals_comparing_all(spark, crowded):
    r = random.Random(1)
    points = [(r.choice(["a", "a", "a", "b", None]), i, r.choice([None, r.randrange(-50, 2_000)])) for i in range(300)]
    windows = []
    for i in range(120):
        start = r.randrange(-60, 2_000)
        windows.append((r.choice(["a", "a", "b", "c", None]), i, start, start + r.choice([-3, 0, 1, 2, 7, 64, 900, 10**12])))
    windows.append(("a", 999, None, 5))
    got = points_in_windows(spark.createDataFrame(points, "k string, p int, t long"),
                            spark.createDataFrame(windows, "k string, w int, s long, e long"), ["k"], "t", "s", "e", crowded)
    want = sorted((p, w) for k, p, t in points for q, w, s, e in windows
                  if k is not None and k == q and None not in (t, s) and s <= t < e)
    assert sorted((x.p, x.w) for x in got.collect()) == want
    none = spark.createDataFrame([], "k string, w int, s long, e long")
    assert points_in_windows(spark.createDataFrame(points, "k string, p int, t long"), none, ["k"], "t", "s", "e").count() == 0


def test_points_look_only_into_bins_of_their_own_keys(spark):
    # Every key has windows of one width of its own, so more keys don't mean more bins for a point.
    windows = spark.createDataFrame([(str(w), w) for w in range(40)], "k string, _width int")
    points = spark.createDataFrame([(str(w), 1 << w) for w in range(40)] + [("none", 1)], "k string, t long")
    got = points_in_bins(points, windows, ["k"], "t").collect()
    assert sorted((int(r.k), r._width, r._bin) for r in got) == [(w, w, 1) for w in range(40)]


def test_points_are_shuffled_for_their_widths_and_for_their_bins_only(spark, capsys):
    points = spark.createDataFrame([("a", 1, 5)], "k string, payload int, t long")
    windows = spark.createDataFrame([("a", 1, 0, 9)], "k string, w int, s long, e long")
    points_in_windows(points, windows, ["k"], "t", "s", "e").explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in step and "payload#" in step for step in steps) == 2


def test_latest_before_equals_looking_through_all(spark):
    r = random.Random(2)
    rows = [(r.choice([1, 1, 1, 2, 3, None]), i, r.choice([None, r.randrange(500)])) for i in range(400)]
    events = [(r.choice([1, 1, 2, None]), r.choice([None, r.randrange(0, 500, 7)])) for _ in range(60)] + [(1, 350)] * 3
    got = latest_before(spark.createDataFrame(rows, "u long, i int, t long"),
                        spark.createDataFrame(events, "u long, at long"), ["u"], "t", "at", chunk_ms=40)
    want = {i: max((at for v, at in events if v is not None and v == u and None not in (at, t) and at < t), default=None)
            for u, i, t in rows}
    assert {x.i: x.at for x in got.collect()} == want and got.count() == len(rows)


def plain_windows(times, since, until, page):
    out, start = [], since
    while start < until:
        later = sorted(t for t in times if start <= t < until)
        end = until if len(later) < page else later[page - 1]
        end = start + 1 if end == start else end
        out.append((start, end, sum(start <= t < end for t in times)))
        start = end
    return out


@pytest.mark.parametrize("piece", [3, 20, 1_000_000])
def test_page_windows_equal_a_plain_walk(spark, piece):
    r = random.Random(3)
    rows = [("few", str(i), r.randrange(0, 900)) for i in range(4)]
    rows += [("many", str(i), r.randrange(0, 900)) for i in range(200)]
    rows += [("bursts", str(i), r.choice([0, 5, 6, 7, 7, 7, 300, 898, 899])) for i in range(150)]
    rows += [("outside", "1", 2_000), ("outside", "2", -5), ("many", None, 3), ("many", "lost", None)]
    rows += rows[:50] + [("few", "0", 899)]
    times = defaultdict(dict)
    for h, i, t in rows:
        if None not in (i, t):
            times[h][i] = min(t, times[h].get(i, t))
    want = {(h, *w) for h, known in times.items() for w in plain_windows(known.values(), 0, 900, 10)}
    got = page_windows(spark.createDataFrame(rows, "history string, record string, time long"), 0, 900, 10, piece).collect()
    assert {tuple(x) for x in got} == want and len(got) == len(want)


def test_page_windows_of_records_without_a_history(spark):
    rows = [(None, str(i), i) for i in range(3)] + [(None, "0", 7), ("a", "0", 7), ("a", None, 8)]
    windows = lambda page: {tuple(r) for r in page_windows(
        spark.createDataFrame(rows, "history string, record string, time long"), 0, 90, page).collect()}
    assert windows(4) == {(None, 0, 90, 3), ("a", 0, 90, 1)}
    assert windows(3) == {("a", 0, 90, 1)}


def test_page_windows_shuffle_times_four_times_at_most(spark, capsys):
    rows = spark.createDataFrame([("a", "1", 5)], "history string, record string, time long")
    # A plan that is fixed before it runs tells which shuffles are used again.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        page_windows(rows, 0, 900, 10).explain("formatted")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    steps = capsys.readouterr().out.split("\n\n")
    # By history, by chunk of time, by piece, and once more by piece with what is held at its start.
    shuffled = [step for step in steps if ") Exchange\n" in step]
    assert sum("time#" in step for step in shuffled) == 4


@pytest.mark.parametrize("leaves", [1, 7, 4096])
def test_changes_turn_the_old_table_into_the_new(spark, leaves):
    r = random.Random(4)
    schema = "id long, month string, amount double, name string"
    month = lambda i: [None, "a", "b", "c"][i % 4]
    old = {i: (i, month(i), float(i), r.choice(["x", None])) for i in range(200)}
    new = {i: row for i, row in old.items() if i % 50}
    for i in range(3, 200, 8):  # all in one month
        new[i] = (i, month(i), float(i) + 1, r.choice(["x", None]))
    new |= {i: (i, month(i), 0.5, "new") for i in range(200, 220)}
    frame = lambda rows: spark.createDataFrame(list(rows.values()), schema)
    got = changes(frame(old), frame(new), ["id"], "month", leaves).collect()
    assert len(got) == len({x.id for x in got}) == len([i for i in old.keys() | new.keys() if old.get(i) != new.get(i)])
    for x in got:
        assert x.change == ("added" if x.id not in old else "removed" if x.id not in new else "changed")
        if x.change == "changed":
            differ = [c for c, a, b in zip(("amount", "month", "name"), *[[v[2], v[1], v[3]] for v in (old[x.id], new[x.id])])
                      if a != b]
            assert x.changed_columns == differ
        old.pop(x.id, None)
        if x.new:
            old[x.id] = tuple(x.new)
    assert old == new
    assert changes(frame(new), frame(new), ["id"], "month", leaves).count() == 0
