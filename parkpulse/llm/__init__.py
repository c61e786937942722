"""Preparing text, pages and embeddings for training language models."""
