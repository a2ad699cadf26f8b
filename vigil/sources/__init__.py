"""Readers and parsers for the stored tables and feeds."""
