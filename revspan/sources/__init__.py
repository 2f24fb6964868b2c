"""Declared input schemas, readers and writers."""
