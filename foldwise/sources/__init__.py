"""Readers and writers for input tables, text and binary files, and job output tables."""
