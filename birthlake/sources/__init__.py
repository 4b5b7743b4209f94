"""Readers and writers for archives, JSON documents, CSV files, stored tables and databases."""
