"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to whole tables and derives compact result columns.
"""
