"""Readers and writers for validated tables, text files of unknown layout, job outputs and upsert tables."""
