"""tillroll: retail order analytics on Apache Spark.

Raw order lines (as a shop's daily exports deliver them) are turned into
current lines, a four-table star (customers, products, orders, order items),
quality reports, revenue / growth / product / discount metrics, RFM customer
segments (MLlib k-means) and Holt-Winters revenue forecasts.  Every operator is
a lazy ``DataFrame -> DataFrame`` function; only sinks, checks that raise and
model fitting run Spark jobs.

Packages:

* ``tillroll.sources``    readers and writers with explicit schemas
* ``tillroll.functions``  column expressions (text normalisation, exact rounding, dates)
* ``tillroll.operators``  the business computations
* ``tillroll.plans``      runnable reports and batch jobs over a folder of tables
* ``tillroll.streaming``  Structured Streaming versions of the running reports
"""

__version__ = "0.1.0"
