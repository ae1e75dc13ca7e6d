"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of name. Operators that filter or rewrite documents
  pass them through unchanged; all others drop them.
"""
