"""Operators that prepare text and vectors for language-model training, one module per operator.

``jobs`` applies each of them to the tables of a folder.
"""
