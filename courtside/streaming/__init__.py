"""Structured Streaming jobs over the staged logs and landed box-score documents."""
