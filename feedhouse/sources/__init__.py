"""Readers for Parquet inputs, the drop folder, the Instagram API and relational databases."""
