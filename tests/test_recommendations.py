"""Recommendations on purchases made up for the test, where people keep to a taste."""

import datetime
import random
from collections import Counter

import pytest

from marketlens.plans import recommendations
from marketlens.plans.recommendations import recommend

KINDS = "customer_unique_id string, at timestamp_ntz, order_id string, product_id string, category string"
START = datetime.datetime(2018, 1, 1)


@pytest.fixture(scope="module")
def history():
    """Six tastes of 20 products each; one buyer in four buys something else. A reseller buys all the time."""
    pick, rows = random.Random(6), []
    for person in range(600):
        for step in range(pick.randint(2, 6)):
            taste = person % 6 if pick.random() < 0.75 else pick.randrange(6)
            product = f"p{taste}-{min(int(pick.expovariate(0.2)), 19)}"
            rows.append((f"c{person}", START + datetime.timedelta(days=pick.randrange(400)), f"o{person}-{step}", product, f"kind {taste // 2}"))
    return rows + [("reseller", START + datetime.timedelta(hours=i), f"r{i}", f"p{pick.randrange(6)}-{pick.randrange(20)}", "kind 0") for i in range(500)]


def test_later_purchases_are_met_better_than_by_a_list_of_what_sells_best(spark, history):
    cut = START + datetime.timedelta(days=250)
    before, later = [r for r in history if r[1] < cut], [r for r in history if r[1] >= cut and r[0] != "reseller"]
    had = {(r[0], r[3]) for r in before}
    asked = {(r[0], r[3]) for r in later if r[0] in {r[0] for r in before}} - had
    shown = recommend(spark.createDataFrame(before, KINDS)).collect()
    found = {(r["customer_unique_id"], r["product_id"]) for r in shown}
    sellers = [product for product, _ in Counter(r[3] for r in before).most_common()]
    listed = set()
    for person in {person for person, _ in asked}:
        listed |= {(person, product) for product in [p for p in sellers if (person, p) not in had][:10]}
    assert not found & had
    assert len(found & asked) > 1.5 * len(listed & asked) > 0
    ranks = {}
    for row in shown:
        ranks.setdefault(row["customer_unique_id"], []).append((row["rank"], -row["score"], row["product_id"]))
    assert set(ranks) | {"reseller"} == {r[0] for r in before}  # who may have bought everything
    for rows in ranks.values():
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, len(rows) + 1)) and [r[1:] for r in rows] == sorted(r[1:] for r in rows)
    assert sum(len(rows) == 10 for rows in ranks.values()) >= len(ranks) - 1


def test_no_purchases_give_no_recommendations(spark):
    assert recommend(spark.createDataFrame([], KINDS)).collect() == []


def test_lists_of_products_are_not_spelled_out_for_each_product(spark, history, monkeypatch):
    written, write = {}, recommendations.materialize

    def counted(df, name):
        out = write(df, name)
        written[name] = out.count()
        return out

    monkeypatch.setattr(recommendations, "materialize", counted)
    assert recommend(spark.createDataFrame(history, KINDS)).count() > 0
    assert written["following_products"] == len({row[3] for row in history})
