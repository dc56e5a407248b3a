"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take and return DataFrames, with input column names passed as arguments. Row-wise
operators add their output columns, overwriting any with the same name. All other operators return
new DataFrames and ignore extra columns. Nothing outside this subpackage depends on it.
"""
