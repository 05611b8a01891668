"""Readers and writers: landed tables, box-score payloads and partitioned loads."""
