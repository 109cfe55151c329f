"""Readers and writers: project tables, catalog files, versioned state, reports."""
