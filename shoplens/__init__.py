"""shoplens: order analytics for an online health-and-pharmacy shop on Apache Spark.

The library turns five raw exports (orders, order lines, payments, product
catalogue, customers) into an order-level fact table and computes the shop's
analyses from it: business KPIs and distributions, monthly demand forecasts
with a backtest, a late-delivery risk model under temporal cross-validation,
RFM customer segments, category affinity rules, cohort retention and ABC
classes.  Every operator is a DataFrame-in / DataFrame-out function, so it
composes with ``DataFrame.transform`` and runs unchanged from a laptop to a
large cluster.
"""

__version__ = "0.1.0"
