"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame of either documents (integer ``doc_id``, string ``text``) or
conversation turns. Unless documented otherwise:

- null text is treated as empty, and a null ``doc_id`` is treated as a regular id;
- each text is processed whole, so task memory scales with the longest text, not the corpus size;
- empty input produces empty output;
- added columns overwrite input columns of the same name, and all other columns pass through
  unchanged.

Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns
its own tasks. When rows are joined to their group of duplicates, lines or passages, ``hot_keys``
salts large groups to limit skew.
"""
