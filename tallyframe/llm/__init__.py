"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one operator with
a general interface and a job of ``(spark, base)`` that applies it to a table of the
dataset folder ``base``.
"""
