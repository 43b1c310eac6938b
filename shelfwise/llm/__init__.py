"""Prepare text for training language models: filter, deduplicate, decontaminate, format and pack it.

Nothing else in the library depends on this package. See ``README.md`` in this directory for a guide.
"""
