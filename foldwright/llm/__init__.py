"""Operators that turn web pages and raw documents into training data for language models.

Unless documented otherwise, ids are integers and words are delimited by the ASCII whitespace
characters ``\\x20`` and ``\\x09`` to ``\\x0D``. All operators accept null and duplicate ids.
A column added by an operator overwrites any input column of the same name;
all other input columns pass through unchanged, regardless of their names.
"""
