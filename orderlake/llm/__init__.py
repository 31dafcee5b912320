"""Preparation of language-model training data from ``documents`` and ``pages``.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies the
operators to whole tables with production settings.
"""
