"""Operators that turn raw text collections into language-model training data.

Each module holds one operator with a general interface over a DataFrame and
one job of ``(spark, root)`` that applies it to the named tables below
``root``.
"""
