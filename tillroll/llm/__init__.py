"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and, at its end, the job that applies
it to the tables of a folder.
"""
