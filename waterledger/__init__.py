"""Water-utility billing and asset analytics on Spark.

The package turns the raw tables of a water utility's billing and asset
systems into a lead service-line inventory, a billing ledger that spans a
system migration, and usage, revenue and data-quality reports.  Every
function takes and returns Spark DataFrames; the heavy lifting is done by
Spark's own operators (scans, joins, aggregations, windows), so the same
code runs on a laptop and on a cluster.

Layout:

* ``sources``   - table schemas, readers, writers and the snapshot workspace
* ``functions`` - column expressions for the utility's codes and dates
* ``operators`` - reusable relational building blocks (per-group picks,
                  pivots, quality checks, link following)
* ``plans``     - the domain transformations, DataFrame in, DataFrame out
* ``streaming`` - incremental ledger aggregation with Structured Streaming
* ``jobs``      - runnable jobs: read a folder of tables, run a plan,
                  publish its tables
"""

__all__ = ["config"]
