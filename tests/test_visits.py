"""Sessions against a plain walk over each visitor's views, made up for the test."""

import datetime
import random

import pytest

from marketlens.plans.visits import session_views, visit_sessions

KINDS = ("view_id long, visitor_id long, viewed_at timestamp_ntz, page string, product_id string, shown_price decimal(18,2), "
         "freight_quote decimal(18,2), order_id string")
DAY = datetime.datetime(2018, 8, 1)


@pytest.fixture(scope="module")
def views():
    """A few visitors around midnight, one that never rests, and views that count nowhere."""
    pick = random.Random(8)
    rows, at = [], DAY
    for i in range(3000):
        at += datetime.timedelta(seconds=pick.choice([1, 700, 1800]))
        rows.append((i, 1, at, "product", f"p{i % 400}", None, None, None))
    for i in range(3000, 3600):
        at = DAY + datetime.timedelta(minutes=pick.choice([10, 30, 31]) * pick.randrange(200), microseconds=pick.choice([0, 0, 1]))
        rows.append((i, pick.randrange(2, 9), at, pick.choice([" Cart", "HOME", "search", None, "other"]), None, None, None, pick.choice([None, None, "o1", "o2"])))
    return rows + rows[:50] + [(9000, None, DAY, "home", None, None, None, None), (9001, 3, None, "home", None, None, None, None)]


def plainly(views, minutes=30):
    sessions, last = {}, {}
    pages = ["home", "search", "product", "cart", "checkout", "confirmation"]
    for _, visitor, at, page, product, _, _, order in sorted({v for v in views if v[1] and v[2]}, key=lambda v: (v[1], v[2], v[0])):
        if visitor not in last or at - last[visitor][0] > datetime.timedelta(minutes=minutes):
            last[visitor] = at, at
        start = last[visitor][1]
        last[visitor] = at, start
        sessions.setdefault((visitor, start), []).append((at, (page or "").strip().lower(), product, order))
    found = []
    for (visitor, start), rows in sessions.items():
        steps = [pages.index(page) for _, page, _, _ in rows if page in pages]
        found.append((visitor, start, rows[-1][0], len(rows), len({p for _, _, p, _ in rows if p}),
                      pages[max(steps)] if steps else None, len({o for *_, o in rows if o})))
    return sorted(found, key=str)


def test_sessions_are_those_of_a_plain_walk(spark, views):
    got = visit_sessions(spark.createDataFrame(views, KINDS)).collect()
    assert sorted(map(tuple, got), key=str) == plainly(views)


def test_views_of_a_shorter_gap_and_of_none(spark, views):
    table = spark.createDataFrame(views, KINDS)
    starts = {tuple(r) for r in session_views(table, 10).select("visitor_id", "session_start").distinct().collect()}
    assert starts == {row[:2] for row in plainly(views, 10)}
    assert visit_sessions(table.limit(0)).collect() == []
