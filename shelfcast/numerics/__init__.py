"""NumPy helpers that run inside Spark tasks, on series that Spark has grouped and aggregated."""
