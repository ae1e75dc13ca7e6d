"""Persistent cache of model outputs, used to avoid repeating inference in later runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from feedhouse import schemas
from feedhouse.operators.conform import empty_frame
from feedhouse.storage.files import list_entry_names


@dataclass(frozen=True)
class ModelOutputCache:
    """File-based output cache for any number of models. New entries are tagged with ``run``.

    Entries are immutable, so the cache is stored as append-only Parquet, partitioned by model.
    A failed write may leave only some entries saved, which is safe.
    """

    location: str
    run: str

    def of(self, output_kind: str, model: str | None) -> "SavedAnswers | None":
        """Return the cache for an output kind and model, or ``None`` if the model is unnamed."""
        folder = f"{self.location.rstrip('/')}/{output_kind}"
        return SavedAnswers(folder, model, self.run) if model else None


@dataclass(frozen=True)
class SavedAnswers:
    """One model's cache of ``question`` (SHA-256 key), ``answer`` and ``asked_in`` (run) rows."""

    folder: str
    model: str
    run: str

    def find(self, keys_df: DataFrame, output_type: DataType) -> DataFrame:
        """Return the cached row for each ``question`` key, omitting cache misses."""
        spark = keys_df.sparkSession
        string_cols = ("question", "asked_in", "model")
        schema = schemas.schema(
            answer=output_type, **dict.fromkeys(string_cols, schemas.STRING)
        )
        if not list_entry_names(spark, self.folder):
            return empty_frame(spark, schema).drop("model")
        cache_df = (
            spark.read.schema(schema)
            .parquet(self.folder)
            .filter(col("model") == self.model)
        )
        # Deduplicate because concurrent jobs may have written the same key.
        hits_df = cache_df.join(keys_df, "question", "left_semi").dropDuplicates(
            ["question"]
        )
        return hits_df.drop("model")

    def add(self, outputs_df: DataFrame) -> None:
        """Append the outputs for keys that were cache misses in :meth:`find`."""
        entries_df = outputs_df.select(
            "question", "answer", "asked_in", lit(self.model).alias("model")
        )
        entries_df.write.mode("append").partitionBy("model").parquet(self.folder)
