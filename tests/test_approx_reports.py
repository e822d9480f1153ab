"""The approximate reports against exact answers computed by DuckDB over the
same raw tables, within the error each report promises (sf0.01 and the small
copy with nulls, repeated rows and repeated keys)."""

import bisect
import os

import duckdb
import pytest

from marketlens import jobs
from marketlens.sources.raw import TABLE_NAMES

ORDERS = """
    SELECT order_id, nullif(lower(trim(order_status)), '') AS order_status FROM (SELECT DISTINCT * FROM shop_orders)
"""
CATEGORIES = """
    SELECT pr.product_id, t.product_category_name_english AS category
    FROM products pr
    LEFT JOIN (SELECT DISTINCT ON (nullif(trim(product_category_name), ''))
                      nullif(trim(product_category_name), '') AS cat, product_category_name_english
               FROM category_translation WHERE nullif(trim(product_category_name), '') IS NOT NULL) t
      ON nullif(trim(pr.product_category_name), '') = t.cat
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    con = duckdb.connect()
    base = os.path.join(data_dir, request.param)
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con, base


def test_buyers_by_state_within_bound(spark, duck):
    con, base = duck
    exact = dict(con.execute("""
        SELECT trim(customer_state), count(DISTINCT customer_unique_id) FROM customers GROUP BY 1""").fetchall())
    records = dict(con.execute("SELECT trim(customer_state), count(*) FROM customers GROUP BY 1").fetchall())
    got = {r["customer_state"]: r for r in jobs.approx_buyers_by_state(spark, base).collect()}
    assert set(got) == set(exact)
    for state, people in exact.items():
        bound = 0.05 * people if people >= 1000 else 50
        assert abs(got[state]["est_people"] - people) <= bound, state
        assert got[state]["customer_records"] == records[state], state


def test_price_quantiles_are_prices_of_the_right_rank(spark, duck):
    con, base = duck
    rows = con.execute(f"""
        WITH o AS ({ORDERS}), i AS (SELECT DISTINCT * FROM order_items), p AS ({CATEGORIES})
        SELECT p.category, i.price::DOUBLE
        FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.product_id = p.product_id
        WHERE o.order_status = 'delivered' AND i.price IS NOT NULL""").fetchall()
    prices = {}
    for category, price in rows:
        prices.setdefault(category, []).append(price)
    got = {r["category"]: r for r in jobs.approx_price_quantiles(spark, base).collect()}
    assert set(got) == set(prices)
    for category, values in prices.items():
        values.sort()
        n = len(values)
        assert got[category]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[category][col]
            # 1-based ranks the returned value occupies among the sorted prices
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{category} {col}: {v} is not one of its prices"
            slack = 0.01 * n + 1
            assert lo <= q * n + slack and hi >= q * n - slack, f"{category} {col}"


def test_top_products_keep_every_heavy_hitter(spark, duck):
    con, base = duck
    counts = dict(con.execute(
        "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id").fetchall())
    n = sum(counts.values())
    got = {r["product_id"]: r["est_items"] for r in jobs.approx_top_products(spark, base).collect()}
    for product, c in counts.items():
        if c >= 0.005 * n:
            assert product in got, product
        if c < 0.004 * n:
            assert product not in got, product
    for product, est in got.items():
        assert abs(est - counts[product]) <= 0.0005 * n, product


def test_column_profile_estimates_within_bound(spark, duck):
    con, base = duck
    exact = {}
    for table in TABLE_NAMES:
        cols = [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall()]
        parts = ", ".join(f"count(*) - count({c}), count(DISTINCT {c})" for c in cols)
        row = con.execute(f"SELECT count(*), {parts} FROM {table}").fetchone()
        for k, c in enumerate(cols):
            exact[(table, c)] = (row[0], row[1 + 2 * k], row[2 + 2 * k])
    got = {(r["table_name"], r["column_name"]): r for r in jobs.approx_column_profile(spark, base).collect()}
    assert set(got) == set(exact)
    for key, (n_rows, n_null, n_distinct) in exact.items():
        r = got[key]
        assert (r["n_rows"], r["n_null"]) == (n_rows, n_null), key
        bound = 10 if n_distinct < 200 else 0.05 * n_distinct
        assert abs(r["est_distinct"] - n_distinct) <= bound, key
        if n_distinct == 1 or n_null == n_rows:
            assert r["droppable"], key
        if 2 <= n_distinct <= 10:
            assert not r["droppable"], key
