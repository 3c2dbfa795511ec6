"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operation as a function of DataFrames: exact, near and
substring deduplication, quality rules, URL filters, language identification,
language-model scores, SentencePiece and byte-level BPE encoding, sharding,
packing, a Merkle manifest and phrase collocations.
``queries`` applies them to the tables of a lake.
"""
