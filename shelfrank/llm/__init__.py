"""Operators that turn a web crawl into training data for language models.

Each operator has its own module, which documents its edge cases. Operators take and return
DataFrames and read only the columns they specify. ``queries`` runs them on a directory of tables.
Nothing else in the library depends on this subpackage.
"""
