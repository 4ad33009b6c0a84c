"""Readers and writers: delimited files, nested JSON, text lines and catalog tables."""
