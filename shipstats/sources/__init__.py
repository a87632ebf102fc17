"""Readers and writers: typed ingest, CSV export, published and partitioned tables."""
