"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents or vectors. The
operators take any DataFrame with an id and a text column (or a vector and a
label column), pay no heed to further columns, and count a null text as empty.
"""
