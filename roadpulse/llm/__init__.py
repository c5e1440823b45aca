"""Corpus preparation for language-model training: deduplication, filtering,
secret scanning, tokenizing, packing, nearest neighbours and web archives.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables of a folder.
"""
