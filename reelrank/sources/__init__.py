"""Readers, ingest jobs and the versioned table store."""
