"""The eight original reports on the nine-order fixture, against rows derived by hand."""

from decimal import Decimal as D

from marketlens.plans import customers, operations, sales
from tests.golden import golden


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_kpis(spark):
    got = rows(sales.category_kpis(golden(spark)))
    assert got == [("books", 3, 170.40, 15.35, 4.50, 217.96, 7.68),
                   ("toys", 1, 80.00, 8.00, 11.02, 0.00, 8.00)]


def test_seller_category_kpis_multiplies_items_by_reviews(spark):
    got = rows(sales.seller_category_kpis(golden(spark)))
    assert got == [("s2", "books", 4, 301, 4.50, 4, 4, 0, 0.00),
                   ("s2", "toys", 2, 120, 1.50, 2, 2, 1, 50.00),
                   ("s1", "toys", 1, 60, None, 0, 1, 0, 0.00),
                   ("s1", None, 2, 50, 4.00, 1, 2, 0, 0.00),
                   ("s1", "books", 2, 29, 3.00, 1, 2, 1, 50.00)]


def test_customer_lifecycle(spark):
    got = rows(customers.customer_lifecycle(golden(spark)))
    assert got == [
        ("u1", "u1", "sao paulo", "SP", 165.75, D("165.75"), 1, 0, 56, 2, 84.58, "4-1-1", "Repeat Buyer",
         "Potential Loyalist"),
        ("u1", "u1", "rio", "RJ", 88.00, D("88.00"), 1, 0, 56, 2, 84.58, "4-1-1", "Repeat Buyer",
         "Potential Loyalist"),
        ("u3", "u3", "manaus", "AM", 35.00, D("70.00"), 2, 193, 193, 2, 35.00, "5-3-3", "Repeat Buyer",
         "Potential Loyalist"),
        ("u2", "u2", "sao paulo", "SP", 32.00, D("64.00"), 2, 32, 32, 2, 32.00, "3-2-4", "Repeat Buyer", "Others"),
        ("u4", "u4", "rio", "RJ", 11.00, D("11.00"), 1, 0, 0, 1, 11.00, "1-4-5", "One-Time Buyer", "Others"),
    ]


def test_monthly_sales_uses_exact_money(spark):
    got = rows(sales.monthly_sales(golden(spark)))
    assert got == [("Nov-2017", 2, 165), ("Dec-2017", 1, 20), ("Jan-2018", 2, 133)]


def test_city_sales(spark):
    got = rows(sales.city_sales(golden(spark)))
    assert got == [("SP", "sao paulo", 2, 2, 185), ("RJ", "rio", 1, 1, 88), ("AM", "manaus", 1, 1, 45)]


def test_delay_vs_review_counts_calendar_days(spark):
    got = sorted(rows(operations.delay_vs_review(golden(spark))))
    assert got == [("o1", -5, 4), ("o1", -5, 5), ("o2", 1, 2), ("o5", 0, 4)]


def test_quarterly_retention_crosses_year_end(spark):
    got = rows(customers.quarterly_retention(golden(spark)))
    assert got == [("2017-Q4", 2, 1, 1, 50.00, 50.00), ("2018-Q1", 2, 0, 2, 0.00, 100.00),
                   ("2018-Q3", 3, 0, 3, 0.00, 100.00)]


def test_state_cohort_revenue(spark):
    got = rows(customers.state_cohort_revenue(golden(spark)))
    assert got == [("AM", 2018, 2018, 0, 70.00, 100.00), ("RJ", 2018, 2018, 0, 88.00, 100.00),
                   ("SP", 2017, 2017, 0, 185.75, 100.00), ("SP", 2017, 2018, 1, 132.00, 71.06),
                   ("SP", 2018, 2018, 0, 66.00, 100.00)]
