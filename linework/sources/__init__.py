"""Readers for text files, file archives, line tables and upstream job outputs."""
