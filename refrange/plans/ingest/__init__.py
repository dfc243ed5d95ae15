"""Ingestion jobs that validate and import uploads and migrate archives."""
