"""headway: transit arrival-prediction reliability on Apache Spark.

The package turns polled arrival predictions into train arrivals, measures
how far each forecast drifted, and reports reliability by line, station and
time window, in batch or as a stream. It also lands and types the warehouse
copy of the feed and checks its quality, freshness, latency and completeness.

Everything is a DataFrame-to-DataFrame function built from Spark's own
operators, so Catalyst plans it and the same code runs on one laptop core or
a thousand executors.
"""

__version__ = "0.1.0"
