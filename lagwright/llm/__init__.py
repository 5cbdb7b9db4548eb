"""Text corpus preparation for language model training.

The operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``
column. Extra columns can have any name and are either ignored or passed through. ``jobs`` applies
each operator to a directory of tables.
"""
