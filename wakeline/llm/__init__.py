"""Operators that prepare text and embeddings for training language models.

This package builds on the library's general helpers, and nothing else in the library imports it.
"""
