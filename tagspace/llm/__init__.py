"""Operators that prepare text, page and vector corpora for language-model training.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to whole tables.  Nothing else in the library depends on this subpackage.
"""
