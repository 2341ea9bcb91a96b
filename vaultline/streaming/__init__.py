"""Structured Streaming forms of the export, vault upsert, reconciliation and feed jobs."""
