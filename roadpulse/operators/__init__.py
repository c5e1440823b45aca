"""DataFrame-to-DataFrame building blocks.

Each function is a narrow transformation or a keyed aggregation with no
side effects, so most of them serve batch and streaming DataFrames alike.
"""
