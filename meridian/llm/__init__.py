"""Building blocks for preparing language-model training data.

Each module holds one operation on a table of texts, vectors or conversations,
as a function on DataFrames, and the job that applies it to a stored table.
Nothing else in the package depends on this subpackage.
"""
