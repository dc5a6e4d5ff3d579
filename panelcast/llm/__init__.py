"""Operators that prepare text corpora, web pages and vectors for language-model training."""
