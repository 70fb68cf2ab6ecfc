"""Prepare a corpus for training language models: extract, filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package. See the package's ``README.md`` for usage.
"""
