"""Column-level helpers: built-in Spark expressions, no Python per row."""
