"""Spark-native analytics for a pizza-delivery business.

The library loads raw order, delivery, courier (runner) and menu tables, cleans
them into typed tables and computes order, runner, ingredient, pricing, rating
and menu reports from them.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans, prunes and
distributes the work.

Sub-packages:

- ``sources``: declared schemas, readers and writers of raw and derived tables.
- ``functions``: reusable column expressions (text parsing, lookups).
- ``operators``: the analytic operators, one module per subject.
- ``plans``: whole jobs and the ``(spark, source_dir)`` query entry points.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
