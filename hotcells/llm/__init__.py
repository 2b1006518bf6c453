"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Text is never truncated.
* Each input row produces one output row, so duplicates are preserved and empty input produces
  empty output.
* Other columns pass through unchanged, including nulls. An input column with the same name as an
  output column is overwritten.

Nothing outside this package depends on it.
"""
