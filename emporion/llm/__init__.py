"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its general interface and, at its end, a
job ``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
