"""Readers with explicit schemas, validation, de-duplication and table writers."""
