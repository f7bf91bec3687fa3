"""Preparation of text corpora for language models, each step a Spark job over a documents table.

Every operator takes DataFrames and returns a DataFrame.  Nothing else in the
library imports this subpackage.
"""
