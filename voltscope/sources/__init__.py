"""Readers for tables and CSV uploads, and table storage with atomic writes."""
