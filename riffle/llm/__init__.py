"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``);
``queries`` runs them with production settings over a folder of tables.
"""
