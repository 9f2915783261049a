"""Preparing text for language-model training: archives, duplicates, filters, tokens, packing, search.

Each module holds one operator that takes and returns DataFrames, with the
column names as arguments. ``jobs`` applies them to a folder of tables.
"""
