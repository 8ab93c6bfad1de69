"""Operators for preparing language-model training text with Spark.

Each module holds one operator over a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and the ready-made job that applies it to a folder of tables.
"""
