"""Normalize each channel's raw exports and API responses into rows with common column names."""

from typing import NamedTuple

from pyspark.sql import DataFrame

X = "X"
LINKEDIN = "LinkedIn"
INSTAGRAM = "Instagram"

ACCOUNT_RUN_KEY = ["run_date", "account_id"]


class ExtractResult(NamedTuple):
    """The result of extracting one feed: valid rows, issues and optional quarantined rows."""

    rows: DataFrame
    issues: DataFrame
    held: DataFrame | None = None
