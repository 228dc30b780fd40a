"""ordertide: order analytics on Spark.

Order messages arrive from a broker topic (or an archive of it), are decoded
and checked, counted once per order, and summed into 30-second event-time
windows per product category: revenue, average order value, order count and
distinct products.  The results are kept in a keyed metrics table, on a Spark
catalog table or in a relational database, by batch jobs and by Structured
Streaming jobs that share the same expressions.
"""

__version__ = "0.1.0"
