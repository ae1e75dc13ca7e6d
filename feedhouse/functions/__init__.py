"""Native Spark column expressions, and array helpers for Python stages."""
