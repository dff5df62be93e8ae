"""Preparing text corpora for language-model training: filters, near-duplicate joins,
scoring, packing, sharding and token files. Nothing outside this package imports it."""
