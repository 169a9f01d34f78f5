"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; `rawflow.llm.jobs` applies them to a
folder of tables.  Nothing else in the library depends on this package.
"""
