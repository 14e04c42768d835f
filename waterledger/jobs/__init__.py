"""Runnable jobs.

Each public function takes a Spark session and the folder holding one
extract of the source tables (one Parquet dataset per table, named as the
table) and returns its result as a DataFrame.  Jobs that publish tables
write them into a workspace under the shared checkpoint folder.
"""
