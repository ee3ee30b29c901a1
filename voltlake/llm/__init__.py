"""Preparation of text corpora for language-model training: search, dedup, tokens, classifiers."""
