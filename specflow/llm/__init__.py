"""Preparation of text corpora for language-model training.

Each module holds one operator over Spark DataFrames; ``jobs`` holds the jobs that
apply them to a folder of Parquet tables. Nothing outside this package imports it.
"""
