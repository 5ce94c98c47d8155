"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` applies them to the tables of a data folder.
"""
