"""Marketplace analytics on Spark.

Turns raw marketplace inputs (orders, items, payments, reviews, customers,
products, sellers, zip points and a category translation) into a star schema
and computes revenue KPIs, regional and category sales, RFM customer
segments, delivery-timeliness and review analyses, data profiles and
dashboard extracts, all as DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
