"""Preparing text corpora for language-model training.

Each module is one operator with its own interface; ``queries`` applies them to
whole tables.  Nothing else in the library imports this subpackage.
"""
