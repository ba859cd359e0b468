"""Readers for the input tables and the raw JSON log and song files."""
