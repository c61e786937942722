"""Readers of landed payloads, the bronze tables and the fetch log."""
