"""Operators that prepare a text corpus and its embeddings for training a language model."""
