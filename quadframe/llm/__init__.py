"""Operators for preparing language-model training data.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to the tables of a corpus folder. Nothing else in the library imports
this package.
"""
