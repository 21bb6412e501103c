"""Text corpus preprocessing for language model training.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null id;
- an empty input produces an empty result;
- other columns pass through, and any that share a name with an output column are overwritten.
"""
