"""tillwise: month-end analytics for restaurant point-of-sale data on Apache Spark.

The package turns raw till tables (order lines, order headers, branches) or a
stores' text export into priced sales lines, classifies them with three
hand-kept mapping sheets and rolls them up into customer checks.  From those
it builds the monthly product-mix, store-mix, store-performance, party-size
and hourly-traffic reports, plus data-quality, trend, basket and streaming
jobs.  Every step is a ``DataFrame -> DataFrame`` transformation that Spark
plans and runs; I/O lives in :mod:`tillwise.sources` and :mod:`tillwise.sinks`.
"""

from tillwise.session import build_session

__all__ = ["build_session"]
