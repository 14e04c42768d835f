"""Column expressions for the utility's identifiers, codes and date encodings.

All are built from Spark's own functions, so they run inside whole-stage
code generation and never call Python per row.
"""
