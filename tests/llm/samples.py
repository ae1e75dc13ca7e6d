"""Synthetic test documents."""

import os
import random
import string

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, label int"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key words seed candidates overlaps node bucket fingerprint component_id version start "
    "bytes spans kept grades score predicted label trusted mark measures found tokens ids shard "
    "slot size lane place file match licence directory _position"
).split()

_rng = random.Random(0)
VOCABULARY = [
    "".join(_rng.choices(string.ascii_lowercase + "éñß", k=_rng.randint(2, 9)))
    for _ in range(2000)
]


def words(seed, num_words):
    """Return ``num_words`` random words, deterministic for a given seed."""
    return random.Random(seed).choices(VOCABULARY, k=num_words)


def random_text(seed, num_words=80):
    """Return ``num_words`` random words joined by spaces."""
    return " ".join(words(seed, num_words))


def edge_case_rows(first_id=1000):
    """Return rows with null, empty, blank, non-Latin and very long text, a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \n\t ",
        "x",
        "日本語のテキスト 🙂 ΟΔΟΣ",
        random_text("long", 60_000),
    ]
    duplicate_row = (first_id + len(texts), random_text("twin"))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, random_text("nameless")),
    ]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding all ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [DOCUMENTS, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return make_df(
        spark, schema, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).coalesce(2)


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table in ``data_dir`` as a list of tuples."""
    table = pq.read_table(os.path.join(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sort_rows(rows):
    """Sort tuples with nulls first, matching the order of ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
