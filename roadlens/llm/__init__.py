"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame functions with their parameters; ``queries`` applies
them to the tables of a data folder.
"""
