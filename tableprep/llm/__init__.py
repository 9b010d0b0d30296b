"""Prepare text corpora for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also
use ``lang`` and ``source``. They process the full text of every row. An operator that adds columns
overwrites existing ones with the same name and passes the rest through; one that returns its own
schema ignores the columns it does not need. Empty input produces empty output.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only reruns
its in-flight tasks. Nothing else in the library imports this package.
"""
