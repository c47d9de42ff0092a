"""Operators for preparing text corpora: language, quality, duplicates, leaks, mixing, archives and chats.

Each module holds one operator as a function of DataFrames and a query
``(spark, data_dir) -> DataFrame`` over the tables of a data folder.
"""
