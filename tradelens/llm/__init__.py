"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and one job over the stored tables taking ``(spark, data_dir)``.
"""
