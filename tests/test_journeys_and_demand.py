"""Numbers within keys, split payments and filled weeks on small rows made up for the tests."""

import random
from decimal import Decimal

import pytest
from marketlens.plans.prepared import Prepared
from marketlens.plans.stock import item_payments
from marketlens.sources.raw import RAW_SCHEMAS, RawTables


def _prepared(spark, **rows):
    return Prepared(RawTables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in RAW_SCHEMAS.items()}))


def test_payments_split_to_the_cent(spark):
    """Thirds, an order without prices, one paid back in total, and one with odd values."""
    def item(order, number, price, freight="0"):
        return order, number, "p", "s", None, price and Decimal(price), freight and Decimal(freight)

    items = [item("thirds", n, "1") for n in (1, 2, 3)] + [item("free", n, None, None) for n in (1, 2)]
    items += [item("back", n, "1") for n in (1, 2, 3)] + [item("odd", 1, "-5", "3"), item("odd", 2, "1"), item("unpaid", 1, "9")]
    paid = [("thirds", "10"), ("free", "0.01"), ("back", "-0.10"), ("odd", "4"), ("odd", "4"), ("odd", None), ("no items", "7")]
    payments = [(order, 1, "voucher", 1, value and Decimal(value)) for order, value in paid]
    split = item_payments(_prepared(spark, order_items=items + items[:2], order_payments=payments)).collect()
    got = {(r.order_id, r.order_item_id): str(r.paid) for r in split}
    assert len(split) == len(got)
    assert got == {("thirds", 1): "3.34", ("thirds", 2): "3.33", ("thirds", 3): "3.33", ("free", 1): "0.01", ("free", 2): "0.00",
                   ("back", 1): "-0.03", ("back", 2): "-0.03", ("back", 3): "-0.04", ("odd", 1): "6.00", ("odd", 2): "2.00"}
