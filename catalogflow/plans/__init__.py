"""Composed jobs over the pipeline's tables: one function per query or run."""
