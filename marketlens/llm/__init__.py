"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and the function
of (spark, dataset folder) that applies it to a whole table.
"""
