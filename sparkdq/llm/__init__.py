"""Corpus preparation for language-model training: filtering, deduplication, tokens and packing.

Every operator takes DataFrames and column names and returns a DataFrame. Text handling runs
inside Arrow batches; Spark partitions, shuffles and joins the work. :mod:`.queries` applies the
operators to a folder of tables.
"""
