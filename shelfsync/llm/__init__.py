"""Operators that turn a large text corpus into training data for language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- null or duplicate ``doc_id`` values are handled like any other value;
- other columns are ignored regardless of their names, and are passed through unchanged by
  functions that return the documents themselves;
- empty input produces an empty result with the usual schema.

Intermediate tables are written to the cluster's shared directory, so losing an executor only
requires rerunning its own tasks. The rest of the library does not depend on this package.
"""
