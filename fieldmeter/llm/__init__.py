"""Operators that prepare text corpora for training language models.

Unless documented otherwise, operators take *documents*: any DataFrame with ``doc_id`` and
``text`` columns. All operators handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed whole. A task needs enough memory for one chunk of rows, or for its longest text.
- IDs may be null or duplicated. Results are matched to input rows by ID and text hash.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input yields an empty result with the usual schema.

Nothing else in the library imports this package.
"""
