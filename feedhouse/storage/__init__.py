"""Storage layer for the shared scratch folder and the warehouse's Parquet tables."""
