"""Tables that change together, state that outlives new files, and forgotten people; all rows are made up for the tests."""

import pytest

from marketlens import jobs
from marketlens.plans.prepared import Prepared
from marketlens.plans.privacy import forget_inactive_people
from marketlens.sources.raw import RAW_SCHEMAS, RawTables

NAMES = "name_id long, owner_kind string, owner_id string, display_name string, recorded_at timestamp_ntz"


@pytest.fixture(scope="module")
def people(spark):
    def order(order_id, customer, bought):
        return order_id, customer, "canceled", bought, None, None, None, None

    rows = {
        "customers": [(c, who, 1000, "Rio", "RJ") for c, who in
                      [("c1", "old"), ("c2", "old"), ("c3", "back"), ("c4", "back"), ("c5", "edge"), ("c6", "undated"), ("c7", None), ("c8", "older")]],
        "shop_orders": [order("o1", "c1", "2016-01-01 00:00:00"), order("o2", "c2", "2017-05-31 23:59:59"), order("o3", "c3", "2016-01-01 00:00:00"),
                        order("o4", "c4", "2018-06-01 10:00:00"), order("o5", "c5", "2017-06-01 00:00:00"), order("o6", "c6", "2016-01-01"),
                        order("o7", "c7", "2016-01-01 00:00:00"), order("o8", "c8", "2016-01-02 00:00:00")],
        "order_reviews": [(f"r{i}", f"o{i}", 5, "title", "text", None, None) for i in range(1, 10)],
    }
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in RAW_SCHEMAS.items()}
    names = [(1, "customer", "old", "Ana", None), (2, "seller", "old", "Shop", None), (3, "customer", "back", "Rui", None), (4, None, None, "?", None)]
    return Prepared(RawTables(**tables)), spark.createDataFrame(names, NAMES)


def test_forgetting_keeps_the_number_of_people(spark, data_dir):
    base = f"{data_dir}/odd"
    before = spark.read.parquet(f"{base}/customers.parquet")
    after = jobs.forget_inactive_people(spark, base)
    assert after.count() == before.count()
    assert after.select("customer_unique_id").distinct().count() == before.select("customer_unique_id").distinct().count()
    assert 0 < after.where("forgotten").count() < after.count()
