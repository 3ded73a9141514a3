"""Readers and writers: billing tables, CSV files, landed raw files and report sinks."""
