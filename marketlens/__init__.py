"""marketlens: marketplace analytics on Apache Spark.

Loads, validates and cleans the nine raw tables of an online marketplace
(orders, items, payments, reviews, customers, sellers, products, category
translations and geolocation samples) and computes sales, delivery, review,
customer-value, retention and cohort reports as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
