"""Preparing text corpora for language-model training: scanning, filtering, de-duplicating, packing, archiving."""
