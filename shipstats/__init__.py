"""shipstats: shipment analytics on Spark.

Cleans raw freight order feeds, enriches them with lane and rate-card tables and
computes delivery, delay and cost KPIs, rankings, trends and chart datasets as
composable ``DataFrame -> DataFrame`` functions built from Spark built-ins.
"""

__version__ = "0.1.0"
