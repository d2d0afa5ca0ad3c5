"""Preparation of text corpora for language-model training.

Each module holds one table operator; ``jobs`` applies them to a folder of
corpus tables.
"""
