"""Data sources and storage: files, tables and scratch space."""
