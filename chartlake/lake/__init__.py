"""Ingestion, migration, validation and maintenance of the snapshot tables."""
