"""Operators that prepare text, page and embedding collections for language-model training."""
