"""Predefined jobs over a directory of input tables, each called as ``query(spark, data_dir)``.

Jobs that write tables accept an output ``location`` and default to a new warehouse in the
shared checkpoint directory. No job modifies its inputs.
"""

from datetime import datetime

from feedhouse.models import Models

# Defaults for the sample data: embedding dimension and batch timestamps.
EMBEDDING_SIZE = 32
FEED_RUN_TIME = datetime(2026, 3, 6)
MIGRATION_RUN_TIME = datetime(2026, 2, 1)
