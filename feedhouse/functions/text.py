"""Tokenize post text for term scoring, and redact access tokens."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    collate,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    zip_with,
)

# English and Spanish letters allowed in terms.
LETTERS = "a-záéíóúüñ"
SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"

ACCESS_TOKEN_PATTERN = rf'access_token=[^&"{SPACE}]*'
REDACTED = "REDACTED"


def has_content(text: Column) -> Column:
    """Check whether ``text`` contains anything other than Unicode whitespace; false for null."""
    return text.isNotNull() & text.rlike(f"[^{SPACE}]")


def _strip_markup(text: Column) -> Column:
    # Without an explicit collation, lowercasing depends on the JVM locale.
    lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    without_urls = regexp_replace(lowercased, f"http[^{SPACE}]+", "")
    return regexp_replace(without_urls, f"@{WORD_CHARACTER}+|#(?={WORD_CHARACTER})", "")


def clean_text(text: Column) -> Column:
    """Lowercase text and strip URLs, mentions and hash signs; other non-letters become spaces."""
    return regexp_replace(_strip_markup(text), f"[^{LETTERS}{SPACE}]", " ")


def words(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Clean and tokenize ``text`` into words of 2+ letters, in order, excluding stop words."""
    tokens = regexp_extract_all(_strip_markup(text), lit(f"[{LETTERS}]{{2,}}"), 0)
    return (
        F.filter(tokens, lambda word: ~word.isin(*stop_words)) if stop_words else tokens
    )


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Return all unigrams followed by all space-joined bigrams."""
    next_tokens = F.slice(tokens, 2, array_size(tokens))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat(left, lit(" "), right)
    )
    return concat(tokens, array_compact(bigrams))


def redact_tokens(text: Column) -> Column:
    """Redact the value of every ``access_token`` parameter in ``text``."""
    return regexp_replace(text, ACCESS_TOKEN_PATTERN, f"access_token={REDACTED}")
