"""Preparation of large text corpora for training language models.

Operators for raw web pages and documents: web archives with duplicate
resolution, byte-level tokenisation, exact, near and substring
de-duplication, fingerprints, toxicity and quality scores, and packing into
training sequences.  Each module holds one operator; ``jobs`` applies them to
a folder of tables.
"""
