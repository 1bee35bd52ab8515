"""Text corpus preparation for language model training: cleaning, deduplication and mixing.

Operators take documents with ``doc_id`` and ``text`` columns and return them with added columns.
Other columns pass through regardless of name, unless an output column of the same name overwrites
them. Empty input produces empty output.
"""
