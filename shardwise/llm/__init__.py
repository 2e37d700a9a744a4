"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ...) and states
what it returns for null, empty and repeated rows. ``jobs`` applies them to a data folder.
"""
