"""Prepare a text corpus for language model training: filter, deduplicate, redact and pack.

Every operator takes a DataFrame with `doc_id` and `text`. Unless its docstring says otherwise:

- Null text is treated as empty, and a null `doc_id` sorts last.
- Rows with the same id and text get the same result. Rows that only share an id are evaluated
  independently.
- Empty input produces empty output.
- Other columns may have any name and any value. They never affect the result.
- Documents are processed whole, so task memory is proportional to the longest one.
"""
