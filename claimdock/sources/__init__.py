"""Readers for Parquet tables, layout files, and landing directories of fixed-width files."""
