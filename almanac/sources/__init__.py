"""Readers and writers for the raw tables, the clean tables and the submission file."""
