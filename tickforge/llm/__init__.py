"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames (quality scoring, benchmark
decontamination, near-duplicate and line deduplication, HTML extraction,
pseudonyms, licence scans, language identification, document fingerprints,
byte-level BPE, conversation tries, embedding clusters, sequence packing) and the query that applies it to a table folder.
"""
