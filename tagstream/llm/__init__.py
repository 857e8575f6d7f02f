"""Preparing web text for language-model training: filters, deduplication and packing."""
