"""A nine-order marketplace built for the tests, with hand-derived report
rows.  All names, ids and amounts are made up for the test."""

from __future__ import annotations

from decimal import Decimal

from marketlens.plans.prepared import Prepared
from marketlens.sources.raw import RAW_SCHEMAS, RawTables

D = Decimal

CUSTOMERS = [
    ("c1", "u1", 1001, "sao paulo", "SP"),
    ("c2", "u1", 2001, "rio", "RJ"),
    ("c3", "u2", 1001, "sao paulo", "SP"),
    ("c4", "u3", 9999, "manaus", "AM"),
    ("c5", "u4", 2001, "rio", "RJ"),
    ("c6", "u5", 1001, "sao paulo", "SP"),
    ("c7", "u6", 2001, "rio", "RJ"),
]
SELLERS = [("s1", 1001, None, None), ("s2", 2001, None, None)]
GEOLOCATION = [(1001, -23.0, -46.0, None, None), (1001, -24.0, -47.0, None, None), (2001, -22.5, -43.5, None, None)]
PRODUCTS = [("p1", "livros", None, None, None, None, None, None, None),
            ("p2", "brinquedos", None, None, None, None, None, None, None),
            ("p3", "outros", None, None, None, None, None, None, None)]
TRANSLATION = [("livros", "books"), ("brinquedos", "toys")]
ORDERS = [
    ("o1", "c1", "delivered", "2017-11-10 12:00:00", None, None, "2017-11-15 00:00:00", "2017-11-20 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-05 00:00:00", None, None, "2018-01-16 00:30:00", "2018-01-15 23:00:00"),
    ("o3", "c3", "delivered", "2017-12-31 23:00:00", None, None, None, "2018-01-10 00:00:00"),
    ("o4", "c3", "canceled", "2018-02-01 09:00:00", None, None, None, "2018-02-10 00:00:00"),
    ("o5", "c4", "delivered", "2018-01-20 00:00:00", None, None, "2018-01-30 18:00:00", "2018-01-30 00:00:00"),
    ("o6", "c5", "canceled", "2018-04-02 10:00:00", None, None, None, None),
    ("o7", "c6", "shipped", "2018-07-01 10:00:00", None, None, None, None),
    ("o8", "c7", "unavailable", "2018-07-02 10:00:00", None, None, None, None),
    ("o9", "c4", "shipped", "2018-08-01 10:00:00", None, None, None, None),
]
ITEMS = [
    ("o1", 1, "p1", "s2", None, D("100.00"), D("10.00")),
    ("o1", 2, "p1", "s2", None, D("50.50"), D("5.25")),
    ("o2", 1, "p2", "s2", None, D("80.00"), D("8.00")),
    ("o3", 1, "p1", "s1", None, D("19.90"), D("0.10")),
    ("o4", 1, "p2", "s2", None, D("40.00"), D("4.00")),
    ("o5", 1, "p3", "s1", None, D("30.00"), D("15.00")),
    ("o6", 1, "p1", "s1", None, D("10.00"), D("1.00")),
    ("o7", 1, "p2", "s1", None, D("60.00"), D("6.00")),
    ("o9", 1, "p3", "s1", None, D("20.00"), D("5.00")),
]
PAYMENTS = [(o, s, None, None, D(v)) for o, s, v in [
    ("o1", 1, "100.00"), ("o1", 2, "65.75"), ("o2", 1, "88.00"), ("o3", 1, "20.00"), ("o4", 1, "44.00"),
    ("o5", 1, "45.00"), ("o6", 1, "11.00"), ("o8", 1, "25.00"), ("o9", 1, "25.00")]]
REVIEWS = [(r, o, s, None, None, None, None) for r, o, s in [
    ("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 2), ("r4", "o3", 3), ("r5", "o4", 1), ("r6", "o5", 4)]]


def golden_raw(spark) -> RawTables:
    def df(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])
    return RawTables(
        shop_orders=df("shop_orders", ORDERS), customers=df("customers", CUSTOMERS),
        order_items=df("order_items", ITEMS), order_payments=df("order_payments", PAYMENTS),
        order_reviews=df("order_reviews", REVIEWS), products=df("products", PRODUCTS),
        category_translation=df("category_translation", TRANSLATION), sellers=df("sellers", SELLERS),
        geolocation=df("geolocation", GEOLOCATION))


def golden(spark) -> Prepared:
    return Prepared(golden_raw(spark))
