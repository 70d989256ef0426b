"""Readers and writers for files, catalog tables, databases, workbooks and message topics."""
