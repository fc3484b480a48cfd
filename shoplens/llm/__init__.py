"""Operators that prepare text for training language models.

Each module holds one operator with its general interface, and a function
``(spark, tables_dir) -> DataFrame`` that applies it to a folder of tables.
"""
