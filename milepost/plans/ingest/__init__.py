"""Ingestion, maintenance and export of the report tables."""
