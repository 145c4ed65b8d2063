"""Text preprocessing operators for language model training.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these conventions:

- Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD. Text is never truncated.
- Each input row produces one output row, unless the operator is a filter. Empty input produces empty output.
- Filters and text transforms preserve the input columns. Other operators return ``doc_id`` and their own
  columns and ignore the rest, so input columns never collide with output or temporary columns.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
