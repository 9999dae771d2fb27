"""Price intervals and current prices, merged in any order, against plain Python versions."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from collections import defaultdict

from gondola.plans import intervals, upsert
from gondola.plans.versions import read_latest

SCHEMA = "id_comercio string, id_bandera string, id_sucursal string, productos_ean string, productos_precio_lista double, feed_date date"
day = lambda n: dt.date(2026, 6, n)


def expected(rows: list[tuple]) -> set[tuple]:
    seen = defaultdict(dict)
    for *key, price, on in rows:
        if None not in key and price is not None and price > 0:
            days = seen[tuple(key)]
            days[on] = min(price, days.get(on, price))
    out = set()
    for key, days in seen.items():
        runs = []
        for on in sorted(days):
            if not runs or runs[-1][0] != days[on]:
                runs.append([days[on], on, on])
            runs[-1][2] = on
        for (price, first, last), after in zip(runs, [*runs[1:], None]):
            out.add((*key, price, first, last, after and after[1]))
    return out


def test_any_merge_order_gives_the_same_table(spark, scratch):
    """Made-up prices of six days, with days left out, prices that come back, repeats and unusable lines."""
    draw = random.Random(3)
    rows = [("1", "1", s, e, draw.choice([1.0, 2.0]), day(n)) for s in "ab" for e in "xyz" for n in range(1, 7) if draw.random() < 0.7]
    rows += rows[:5] + [("1", "1", "a", "x", None, day(3)), ("1", None, "a", "x", 1.0, day(3)), ("1", "1", "a", "x", -1.0, day(2)), ("2", "1", "a", "x", 9.0, day(4))]
    frame = spark.createDataFrame(rows, SCHEMA).cache()
    for run, order in enumerate(([1, 2, 3, 4, 5, 6], [4, 1, 6, 3, 5, 2, 4, 1])):
        histories, current = f"{scratch}/h{run}", f"{scratch}/c{run}"
        for n in order:
            for merge, table in ((intervals.merge_prices, histories), (upsert.upsert_current_prices, current)):
                merge(spark, table, frame.where(frame.feed_date == day(n)), buckets=4)
        found = intervals.price_intervals(spark, histories)
        assert {tuple(r) for r in found.collect()} == expected(rows) and found.count() == len(expected(rows))
        latest = {(*r[:5], r[6]) for r in expected(rows) if r[7] is None}
        assert {tuple(r) for r in upsert.current_prices(spark, current).collect()} == latest
    then = {(*r[:4], r[4]) for r in expected(rows) if r[5] <= day(3) and (r[7] is None or r[7] > day(3))}
    assert {tuple(r) for r in intervals.prices_on(spark, histories, "2026-06-03").collect()} == then


def test_a_merge_shuffles_new_lines_only(spark, scratch):
    rows = [("1", "1", str(i), "x", 1.0, day(1)) for i in range(50)]
    frame = spark.createDataFrame(rows, SCHEMA)
    upsert.upsert_current_prices(spark, scratch, frame, buckets=8)
    keys = list(upsert.BRANCH_PRODUCT_KEY)
    joined = read_latest(spark, scratch).join(frame.select(*keys).hint("merge"), keys, "full_outer")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        joined.explain()
    stored = plan.getvalue().split("FileScan parquet")[0].rsplit("SortMergeJoin", 1)[-1]
    assert "Exchange" not in stored and "Bucketed: true" in plan.getvalue()
