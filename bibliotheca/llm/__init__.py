"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds the
ready-made reports over an extract folder.
"""
