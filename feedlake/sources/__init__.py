"""Readers and writers: topics, lake folders, CSV files, catalog tables and scratch space."""
