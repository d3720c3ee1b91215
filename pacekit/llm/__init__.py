"""Preparing text for language-model training: formatting, de-duplication, screening and mixing.

Every operator takes and returns DataFrames.  Work on whole texts runs in Arrow batches inside
Spark tasks (``text_arrays``), everything that has to meet across documents goes through
Spark's own joins and aggregations.
"""
