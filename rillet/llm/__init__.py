"""Preparing text corpora for language models, as Spark jobs.

Every module holds one operation on a table of documents (or of chat turns)
and a job that applies it to the stored tables.  Nothing else in the library
imports this subpackage.
"""
