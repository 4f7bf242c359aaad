"""Preparing text corpora for language-model training.

Each module is one operator from DataFrames to DataFrames, with a job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
