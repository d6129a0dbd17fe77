"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (an id and a text
column); `queries` applies them to a folder of tables.
"""
