"""Operators that prepare training text: filtering, deduplication, search, tokenising and packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
the tables of a folder.
"""
