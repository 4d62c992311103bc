"""Preparing text corpora for language-model training.

One module per operator; each takes DataFrames and returns a DataFrame. The
``(spark, base)`` functions at the end of a module apply its operator to the
corpus tables under ``base``.
"""
