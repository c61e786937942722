"""Structured Streaming jobs fed by landed lines or the attempt log as they arrive."""
