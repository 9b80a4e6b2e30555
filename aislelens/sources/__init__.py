"""Typed reads of the retail extracts, ingest with quarantine, and result-table sinks."""
