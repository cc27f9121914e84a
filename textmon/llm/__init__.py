"""Operators that turn a raw corpus into training data for language models.

The document operators accept any DataFrame with ``doc_id`` (integer) and ``text`` columns, and
follow the same contract:

- The output has one row per input row, with all input columns plus the operator's output columns.
  An input column with the same name as an output column is overwritten; the rest are unchanged.
- Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result.
  Rows that only share a ``doc_id`` are distinct documents.
- "Earlier" means a smaller ``doc_id``, with nulls first. Ties are broken by a hash of the text, so
  results are independent of row order and partitioning.
- Null text has no words. Texts are never truncated. Empty input produces empty output.
"""
