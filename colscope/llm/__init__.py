"""Preparation of text corpora for training language models, as Spark jobs.

Mixing, near-duplicate removal, benchmark decontamination, language-model and
toxicity scores, licence scans, vector search and web archives.  Operators take
and return DataFrames; ``jobs`` binds them to a folder of Parquet tables.
"""
