"""Text corpus preprocessing for language-model training.

All operators take `docs`, a DataFrame with an integer `doc_id` and a `text`, and follow these rules:

- Null text is treated as empty, and text is never truncated. Each text must fit in a single task.
- A document's key is its id combined with its text. A null id is therefore a valid id, and rows
  with the same id but different text are different documents.
- Duplicate rows each get their own result.
- Reports read only the columns they name, and filters pass all other columns through unchanged, so
  extra columns may have any name.
- Empty input produces empty output with the usual schema.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns its tasks.
"""
