"""Readers and writers for input tables, landed files, databases, lake tables and object storage."""
