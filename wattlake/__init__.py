"""Wattlake: an energy data warehouse on Apache Spark.

Ingests raw downloads and exports from a landing zone into typed, time-partitioned Parquet tables
and runs analytics on them. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
