"""orderlake: a Spark-native bronze / silver / gold lakehouse for marketplace order data.

The library turns raw marketplace exports (orders, customers, order lines, payments,
reviews, products, sellers, postal geolocation, category names and a customer address
change feed) into tables that can be trusted for analysis.  Every job is a plain
DataFrame / SQL / Structured Streaming plan, so Catalyst prunes columns, pushes filters
into the scans and picks join strategies from real sizes.

Sub-packages:

* ``sources``   - declared schemas, raw table access, CSV reading and profiling.
* ``functions`` - column expressions shared by the jobs (text folding, UTC calendar).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (quality checks,
  deduplication, validation, change data capture, type 2 history, sketches).
* ``plans``     - the layer jobs: bronze loads, silver builds, gold marts and analyses.
* ``streaming`` - incremental ingestion and Structured Streaming jobs.
"""

__version__ = "0.1.0"
