"""Readers for the listing, line, staging and summary tables, and for raw files."""
