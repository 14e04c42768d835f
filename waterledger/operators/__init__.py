"""Relational building blocks shared by the plans.

They are compositions of Spark's aggregations, joins and windows chosen for
their behaviour under skew: per-group picks reduce with partial
aggregation instead of sorting a whole group in one task.
"""
