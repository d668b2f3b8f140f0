"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Unless documented otherwise, each operator takes a
DataFrame with ``doc_id`` and ``text``, ignores other columns and treats null text as an empty string.
"""
