"""Preparing text corpora for language-model training: extraction, filtering, joins, mixing, output."""
