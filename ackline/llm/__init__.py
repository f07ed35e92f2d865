"""Text corpus preprocessing for language model training: cleaning, deduplication and packing.

The operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- each input row produces one output row, including duplicates and rows with null IDs;
- empty input produces an empty result with the usual schema;
- other columns are ignored or passed through, regardless of their names and values.
"""
