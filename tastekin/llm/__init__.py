"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, duplicate rows each get the same result, and
empty input produces empty output. Operators that add columns preserve all input columns, whatever
their names, and overwrite only those that share a name with an output column.

The rest of the library does not depend on this package.
"""
