"""Preparation of text corpora for model training, as Spark jobs.

One module per operator.  Every operator takes DataFrames and column names,
keeps columns it does not know, and never relies on a column name of its own
being free: helper columns get names that the input does not use.
"""
