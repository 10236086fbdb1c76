"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents and the job that runs it
on a folder of tables.  Nothing else in tripgrid imports this subpackage.
"""
