"""Preparing text corpora for language-model training: extraction, language, duplicates, leaks, mixing, tokens."""
