"""Operators that prepare text corpora for language model training.

Each module holds one operator over DataFrames; `queries` applies them to the
tables of a folder, and `corpus_pipeline.py` at the top of the repository chains
five of them.  Nothing else in the library imports this subpackage.
"""
