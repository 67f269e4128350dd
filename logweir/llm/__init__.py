"""Text corpus preparation for language model training: filtering, deduplication, tokenising, search, sharding.

The operators take a table of documents, with an integer ``doc_id`` and a ``text`` column, and return DataFrames.
Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for a guide.
"""
