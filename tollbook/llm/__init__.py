"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Unless documented otherwise, each operator:

- Reads the full `text` column of every row and treats null as an empty string.
- Adds its output columns to the input, overwriting columns with the same names and passing all others through.
- Treats duplicate rows as separate documents, and returns an empty result for empty input.
- Holds one batch of rows per task, so memory usage scales with the longest text rather than the table size.
"""
