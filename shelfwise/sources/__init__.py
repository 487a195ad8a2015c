"""Readers and writers for input tables, file formats, databases, topics and versioned folders."""
