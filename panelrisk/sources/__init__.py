"""Readers and writers for declared tables, raw CSV files, job outputs and upserted tables."""
