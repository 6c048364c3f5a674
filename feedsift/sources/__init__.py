"""Readers and writers for survey tables and exported files."""
