"""Readers and writers for the catalog, text files, stored tables and scratch storage."""
