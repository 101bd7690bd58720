"""Ingest raw files into deduplicated, profiled batches."""
