"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames, and a ready-to-run
job ``(spark, folder) -> DataFrame`` over the tables of a folder. Nothing outside this
subpackage imports it.
"""
