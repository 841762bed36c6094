"""Operators that prepare large text and web corpora for model training."""
