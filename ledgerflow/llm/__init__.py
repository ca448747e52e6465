"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents or web pages; the
``queries`` module applies them with production settings to whole tables.
"""
