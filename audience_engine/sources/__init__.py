"""Declared schemas and the readers and writers of every stored table."""
