"""Readers and writers for files and tables. Paths may be any Hadoop-compatible URI."""
