"""Operators that prepare text corpora for training language models.

They filter, deduplicate, format, tokenize and shard documents. The warehouse does not depend on
this package.
"""
