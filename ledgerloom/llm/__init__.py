"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator with its general interface and, beside it, a
job ``job(spark, folder)`` that applies it to the whole ``documents`` table of
a folder.  Nothing outside this subpackage imports it.
"""
