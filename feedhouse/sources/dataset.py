"""Read input tables from a folder containing one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.storage.files import list_entry_names

# Stop words collected into a list are inlined as a literal set in the query plan.
MAX_LISTED_STOP_WORDS = 2000


class Dataset:
    """Reads the tables of :data:`feedhouse.schemas.INPUT_TABLES` by name: ``data["brands"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.INPUT_TABLES[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def __contains__(self, name: str) -> bool:
        return f"{name}.parquet" in list_entry_names(self.spark, self.folder)

    def stop_words(self) -> list[str] | DataFrame:
        """Return all stop words as a list, or as a DataFrame to join if too many to inline."""
        words_df = self["stop_words"].select("word").dropna()
        rows = words_df.take(MAX_LISTED_STOP_WORDS + 1)
        return (
            words_df
            if len(rows) > MAX_LISTED_STOP_WORDS
            else sorted({row.word for row in rows})
        )
