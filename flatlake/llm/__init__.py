"""Operators that turn raw pages and documents into training data for language models.

Most take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these rules:

- Each input row, including duplicates, is returned once with its original columns plus the output
  columns. An output column overwrites an input column of the same name. No other name is reserved.
- Null text is treated as an empty string, and empty input produces empty output.
- When ids determine which duplicate is kept, rows with a null ``doc_id`` are excluded from
  comparison and pass through unchanged.
- Each text is loaded in full. A task needs memory for a few megabytes of text, or in proportion to
  its longest text if that is larger.
- Intermediate tables are written to shared storage, so losing an executor only reruns its tasks.
"""

from flatlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
