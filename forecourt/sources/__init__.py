"""Readers and writers: input tables, CSV and JSON files, saved state, the feed service and brokers."""
