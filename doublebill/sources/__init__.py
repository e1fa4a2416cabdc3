"""Readers and writers for logs, tables, reports, scratch space and updatable stores."""
