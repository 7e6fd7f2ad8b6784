"""Ingestion of delivered CSV files into the typed staging table."""
