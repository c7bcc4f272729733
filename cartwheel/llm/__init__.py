"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operation over a table of documents, pages or vectors:
near-duplicate joins, token files, sequence packing, sharding, text extraction,
mixing, secret and toxicity scans, fingerprints, collocations, whitening, and
nearest-neighbour and exact top-k search.
"""
