"""Marketplace analytics on Spark.

Turns the raw exports of an online marketplace (orders, items, payments, reviews,
customer records, products, sellers and zip-prefix geolocation) into a star schema,
monthly KPI marts and data-quality reports, plus the analytical, streaming and
model-training jobs built on top of them.  Every job is a composition of DataFrame
operations, so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__all__ = ["session", "jobs"]
