"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents or vectors: sharding,
fingerprints, language identification, repeat removal, near-duplicate joins,
sequence packing, nearest neighbours, source mixing and n-gram scoring.
``queries`` applies them to the tables of a data folder.
"""
