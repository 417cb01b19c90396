"""Spark jobs for retail fuel price feeds: ingest, clean, merge, publish, subscribe and analyse."""
