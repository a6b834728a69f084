"""stockroom: a retail sales warehouse on Apache Spark.

Raw deliveries (bronze) are cleaned into typed, deduplicated silver tables,
kept as type-2 history in dimensions, joined into a sales star schema (gold)
and summarised into marts, quality logs and reports. Every job is a plain
DataFrame program, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
