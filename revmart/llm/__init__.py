"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to a folder of
tables.  Work tables are written below the cluster's shared checkpoint folder, never to a local disk.
"""
