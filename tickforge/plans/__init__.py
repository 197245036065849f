"""Whole jobs over a table folder: each function takes (spark, base folder).

A table folder holds the input tables as ``<name>.parquet``. Functions read
what they need, compose the operators and return the result DataFrame;
jobs with side effects (serving tables, lake, streams) write under the
session's checkpoint folder and return what they wrote.
"""
