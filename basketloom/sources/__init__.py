"""Data sources and sinks: schemas, tables, text files, streams and scratch storage."""
