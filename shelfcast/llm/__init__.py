"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, operators preserve all other columns, and added columns overwrite existing ones with the same name.
"""
