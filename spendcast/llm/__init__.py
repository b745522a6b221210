"""Corpus preparation for training language models: archives, deduplication, filtering, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies the
operators to a folder of tables.
"""
