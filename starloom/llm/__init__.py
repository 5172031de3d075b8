"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that runs
it over a folder of tables.  Documents are rows with an id and a text; web
pages have a url and html; embeddings are arrays of floats.
"""
