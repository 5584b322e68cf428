"""Operators that prepare text corpora for training language models.

Each module holds one operator and states its method and its treatment of odd
rows; :mod:`mailtrail.llm.jobs` applies the operators to whole tables.
"""
