"""Preparation of large text collections for language-model training.

Each module holds one operator with its own interface over DataFrames and one
query function of (spark, data_dir) that applies it to the whole table.
"""
