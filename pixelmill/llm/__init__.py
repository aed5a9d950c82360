"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its own parameters,
and a job of ``(spark, folder)`` that applies it to a whole table.
"""
