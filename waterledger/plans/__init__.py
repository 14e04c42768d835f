"""Domain transformations: DataFrames in, DataFrames out, nothing written."""
