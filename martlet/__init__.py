"""martlet: a multi-channel retail sales mart on Apache Spark.

Stages raw store, catalog and web sales and returns, builds a signed
transaction ledger enriched with customer, store and date attributes, checks
keys and freshness, keeps type-2 history, and runs the sales, customer and
inventory reports of the mart, all as DataFrame jobs.
"""

__version__ = "0.1.0"
