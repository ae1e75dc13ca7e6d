"""Surrogate keys for warehouse rows, and fingerprints used as join keys for large values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    concat,
    concat_ws,
    lit,
    lpad,
    md5,
    rtrim,
    substring_index,
    to_json,
    unhex,
    xxhash64,
)

# Represents a null key part in the hash input. Stored keys depend on this value.
NULL_PLACEHOLDER = "None"


def row_hash(*parts: Column) -> Column:
    """Return the lowercase hex MD5 of the parts joined by ``|``."""
    strings = [coalesce(part.cast("string"), lit(NULL_PLACEHOLDER)) for part in parts]
    return md5(concat_ws("|", *strings))


def metric_key() -> Column:
    """Build a metric key from the account ID and the timestamp truncated to seconds."""
    truncated_timestamp = substring_index(col("metric_date").cast("string"), ".", 1)
    return row_hash(col("account_id"), truncated_timestamp)


def post_key() -> Column:
    """Build a post key from the account ID and exact text, so an edited post is a new row."""
    return row_hash(col("account_id"), col("post_text"))


def term_key() -> Column:
    """Build a term score key from the account ID and the term."""
    return row_hash(col("account_id"), col("term"))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of full texts and vectors."""
    return concat_ws("-", *[F.hex(xxhash64(lit(seed), *columns)) for seed in (0, 1)])


def digest(*columns: Column | str) -> Column:
    """Return the :func:`fingerprint` as 16 bytes, for keys that are shuffled with every row."""
    hashes = [lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (0, 1)]
    return unhex(concat(*hashes))


def normalize_name(name: Column) -> Column:
    """Normalize ``name`` for lookups that ignore case, accents and trailing spaces."""
    return collate(rtrim(name), "UNICODE_CI_AI")


def group_key(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` into one string grouping key, which is constant if there are none."""
    return to_json(array(*[col(name).cast("string") for name in columns]))
