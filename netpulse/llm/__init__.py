"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``jobs`` applies them to the ``documents`` and ``pages`` tables of a folder.
"""
