"""Preparation of text corpora for language-model training.

Main-text extraction, quality rules, duplicate removal, secret and toxicity
scans, tokenization, packing, sharding and vector search.  Each module holds one
operator over DataFrames; :mod:`shipstats.llm.jobs` applies them to a folder of
corpus tables.
"""
